import re
from collections import Counter
from itertools import pairwise

import pytest

from rowtide.llm import queries
from rowtide.llm.url_filter import (
    MAX_BROADCAST_BYTES,
    extract_alias_links,
    classify_urls,
)
from tests.llm.corpus_data import read_table_rows, with_clashing_columns


def reference_verdict(url, rules=queries.URL_RULES):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), verdict == "allow", domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


def make_rules_df(spark, rules):
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )


def test_query_matches_brute_force(spark, sample):
    expected = [
        (row["page_id"], *reference_verdict(row["url"]), None)
        for row in read_table_rows(sample, "pages")
    ]
    assert sorted(queries.url_verdicts(spark, str(sample)).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_classifies_edge_case_urls(spark, max_broadcast_bytes):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://NET/",
        "http://net",
        "http://a.net?x=/",
        "http://magnet/",
    ]
    urls += [
        "HTTP://WWW.Example.NET/en/1#x",
        "http://example.net/EN/",
        "http://badexample.net/en/",
        "http://a.net:80/",
    ]
    urls += [
        "http://É.org/fr/\n?u=http://b.net/",
        "a?b://example.com/de/",
        "http://tie.test/",
    ]
    urls += [f"http://{'a.' * 9999}net/"]
    rules = [
        *queries.URL_RULES,
        *queries.URL_RULES,
        ("block", "tie.test", "/"),
        ("allow", "tie.test", "/"),
    ]
    rows = [
        (page_id, url, None)
        for page_id, url in [*enumerate(urls), (4, urls[4]), (None, urls[4])]
    ]
    pages_df = make_pages_df(spark, rows)
    rules_df = make_rules_df(spark, [*rules, (None, "net", "/"), ("block", None, None)])
    actual = classify_urls(
        pages_df, rules_df, extract_alias_links(pages_df), max_broadcast_bytes
    ).collect()
    expected = {
        (page_id, url, *reference_verdict(url, rules), None): 1
        for page_id, url, _ in rows
    }
    assert Counter(map(tuple, actual)) == expected


def test_blocks_propagate_to_aliases_unless_allowlisted(spark):
    hops = [f"http://hop.test/{i}" for i in range(40)]
    rows = [
        (
            1,
            "http://a.test/",
            """<LINK href='https://Spam.test/x?a=1&amp;b=2#top' rel="canonical">""",
        ),
        (
            2,
            "http://a.test/dir/old",
            '<meta http-equiv="Refresh" content="0; URL=../">',
        ),
        (3, "http://trusted.test/", '<link rel=canonical href="//a.test">'),
        (4, hops[0], None),
        (
            5,
            "http://b.test/",
            '<!-- <link rel="canonical" href="http://spam.test/"> --><a href="http://spam.test/">',
        ),
        (
            6,
            "http://c.test/",
            '<link rel="canonical" href="http://b.test/"><link rel="canonical" href="http://[">',
        ),
        (7, None, '<link rel="canonical" href="http://spam.test/">'),
        (
            8,
            "http://a.test/?other",
            '<link rel="stylesheet" href="http://spam.test/canonical.css">',
        ),
    ]
    pages_df = make_pages_df(spark, rows)
    redirects_df = spark.createDataFrame(
        list(pairwise([*hops, "https://a.test/", hops[5]])), "url string, target string"
    )
    rules_df = make_rules_df(
        spark, [("block", "spam.test", None), ("allow", "trusted.test", "/")]
    )
    actual = classify_urls(
        pages_df, rules_df, extract_alias_links(pages_df).union(redirects_df)
    ).collect()
    blocked = ("block", "spam.test/x?a=1&b=2")
    allowed = ("allow", None)
    expected = [blocked, blocked, allowed, blocked, allowed, allowed, allowed, allowed]
    assert [(row.verdict, row.blocked_alias) for row in sorted(actual)] == expected


def test_empty_tables(spark):
    empty_df = make_pages_df(spark, [])
    single_df = make_pages_df(spark, [(1, "http://a.net/", "")])
    assert (
        classify_urls(
            empty_df,
            make_rules_df(spark, queries.URL_RULES),
            extract_alias_links(empty_df),
        ).collect()
        == []
    )
    assert (
        classify_urls(
            single_df, make_rules_df(spark, []), extract_alias_links(single_df)
        )
        .first()
        .verdict
        == "allow"
    )
