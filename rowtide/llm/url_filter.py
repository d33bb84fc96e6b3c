"""Apply allow and block rules to URLs, propagating blocks to the aliases of a blocked URL.

Redirects and canonical links indicate that two URLs serve the same page. These links form a graph, and a connected
component containing a blocked URL is blocked entirely, regardless of chain length or whether that URL was crawled.
A direct rule match always takes precedence, so links cannot override an explicit allow.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from rowtide.llm.arrays import as_strings, to_utf8
from rowtide.llm.tasks import make_arrow_udf
from rowtide.operators.components import connected_components
from rowtide.operators.joins import salted_join
from rowtide.store.scratch import materialize, materialize_with_metrics

# Rule tables up to this size are broadcast. Larger ones use a salted join on host.
MAX_BROADCAST_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 64
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_CANONICAL_LINK = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
_META_REFRESH = (
    r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r"""[^<>]*\scontent\s*=\s*["']?[\d.\s]*[;,]\s*url\s*=\s*["']?([^"'\s<>]+)"""
)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` to `/`, `?`, `#` or the end, with A-Z lowercased. Empty if missing."""
    return translate(
        _extract_url_part(url, "://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host to `?`, `#` or the end. Empty if the URL is null or has no `://`."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return (url, target) for each canonical link and meta refresh in `html`, ignoring comments and scripts.

    Relative targets are resolved against the page's URL. Unresolvable targets are null.
    """
    markup = regexp_replace("html", _INERT_MARKUP, "").alias("markup")
    references = concat(
        *(
            regexp_extract_all("markup", lit(pattern))
            for pattern in (_CANONICAL_LINK, _META_REFRESH)
        )
    )
    matches = pages.filter(col("html").rlike("(?i)canonical|refresh")).select(
        "url", markup
    )
    matches = matches.select(
        "url", explode(array_distinct(references)).alias("reference")
    )
    return matches.select(
        "url", make_arrow_udf(_resolve, "string")("url", "reference").alias("target")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return (page_id, url, host, path, rule, verdict, blocked_alias) for each distinct (page_id, url) in `pages`.

    `rules` has (verdict, host, path), where verdict is `allow` or `block`. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest match applies, with ties going to allow, and is
    reported as its concatenated host and path. A null path is treated as empty. Rules with no host or an unknown
    verdict are ignored.

    `links` has (url, target), e.g. from `extract_alias_links` or a crawler's redirect log. Scheme and fragment are
    ignored when comparing URLs. A page with no matching rule is blocked if links connect it to a blocked URL, and
    `blocked_alias` is the first such URL in sort order. Otherwise it is allowed, as are null and malformed URLs.
    """
    rules = _RuleMatcher(rules, max_broadcast_bytes)
    classified = materialize(rules.apply(pages.select("page_id", "url"), col("url")))
    classified = classified.withColumn("address", _normalize_url("url"))
    classified = salted_join(
        classified, _blocked(links, rules), ["address"], ["page_id"]
    )
    blocked_alias = when(isnull("rule"), col("blocked_alias"))
    return classified.select(
        "page_id",
        "url",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "rule",
        coalesce(
            "verdict", when(blocked_alias.isNull(), "allow").otherwise("block")
        ).alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


class _RuleMatcher:
    def __init__(self, rules: DataFrame, max_broadcast_bytes: int):
        rules = rules.filter("host != '' AND verdict IN ('allow', 'block')").select(
            translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
                "domain"
            ),
            coalesce("path", lit("")).alias("prefix"),
            "verdict",
        )
        size = F.sum(
            octet_length("domain") + octet_length("prefix") + _ROW_OVERHEAD_BYTES
        )
        self._table, metrics = materialize_with_metrics(
            rules, size=size, labels=F.max(F.size(split("domain", r"\.")))
        )
        self._most_labels = metrics["labels"] or 1
        self._small = (metrics["size"] or 0) <= max_broadcast_bytes

    def apply(self, df: DataFrame, url: Column) -> DataFrame:
        """Return distinct rows with the `rule` and `verdict` for their URL. Both are null if no rule matches."""
        domains = array(
            *(
                substring_index("host", ".", -n_labels)
                for n_labels in range(1, self._most_labels + 1)
            )
        )
        prefix_matches = col("path").startswith(col("prefix"))
        lookups = df.select(
            "*", url_host(url).alias("host"), url_path(url).alias("path")
        )
        lookups = lookups.withColumn("domain", explode(array_distinct(domains)))
        if self._small:
            broadcast_rules = broadcast(
                self._table.withColumnRenamed("domain", "ruled")
            )
            joined = lookups.join(
                broadcast_rules,
                (col("domain") == col("ruled")) & prefix_matches,
                "left",
            )
        else:
            joined = salted_join(
                lookups, self._table, ["domain"], df.columns, condition=prefix_matches
            )
        rule = concat("domain", "prefix")
        priority = struct(
            length(rule), col("verdict") == "allow", rule.alias("rule"), "verdict"
        )
        best_matches = joined.groupBy(*df.columns).agg(
            F.max(when(isnotnull("verdict"), priority)).alias("best")
        )
        return best_matches.select(*df.columns, "best.rule", "best.verdict")


def _blocked(links: DataFrame, rules: _RuleMatcher) -> DataFrame:
    """Return (address, blocked_alias) for every URL in a connected component that contains a blocked URL."""
    edges = materialize(
        links.select(
            _normalize_url("url").alias("a"), _normalize_url("target").alias("b")
        ).filter("a != b")
    )
    members = materialize(connected_components(edges).toDF("address", "component"))
    directly_blocked = rules.apply(members, concat(lit("://"), "address")).filter(
        "verdict = 'block'"
    )
    blocked_components = directly_blocked.groupBy("component").agg(
        F.min("address").alias("blocked_alias")
    )
    return materialize(
        salted_join(
            members, blocked_components, ["component"], ["address"], "inner"
        ).drop("component")
    )


def _normalize_url(url: Column | str) -> Column:
    """Normalize a URL to its host, path and query, or null if it has no host. An empty path becomes `/`."""
    host, path, query = (
        url_host(url),
        url_path(url),
        _extract_url_part(url, r"://[^?#]*(\?[^#]*)?"),
    )
    return when(host != "", concat(host, when(path == "", "/").otherwise(path), query))


def _extract_url_part(url: Column | str, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def _resolve(urls: pa.Array, references: pa.Array) -> Iterator[pa.Array]:
    def resolve_url(base_url: str, reference: str) -> str | None:
        try:
            return urljoin(
                base_url,
                re.sub(r"&#?\w+;", lambda entity: unescape(entity[0]), reference),
            )
        except ValueError:
            return None

    yield pa.array(
        map(resolve_url, as_strings(to_utf8(urls)), as_strings(to_utf8(references))),
        pa.string(),
    )
