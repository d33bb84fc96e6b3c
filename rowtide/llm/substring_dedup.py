"""Substring deduplication: find and remove passages repeated from an earlier document, exactly or with small edits.

1. Extract *seeds* from each text: the hashes of all word k-mers, with k small enough that a passage shares one with
   its source however its edits are distributed. Longer k-mers, sampled by winnowing (Schleimer, Wilkerson and Aiken,
   2003), identify the source when the short ones are common phrases.
2. Join each occurrence of a seed with its first occurrence. This produces one *anchor* per occurrence, regardless of
   how many documents share the passage (`seeding`).
3. Merge each document's anchors into exact matches. Prune a document pair if the words around its matches prove that
   none can extend into a passage (`screening`). Chain the remaining matches per source (`chaining`).
4. Fetch the words around every chain, however short, from both documents and align them (`alignment`).
   If an alignment reaches the edge of an excerpt, retry with wider excerpts until it is no longer truncated.

Joining only with first occurrences could miss a passage whose parts each first occurred somewhere else. So where
anchors cover `min_words` words that no single match contains, windows of that length are also compared
(`exact_windows`). Together, these steps guarantee the removal of every run of `min_words` consecutive words that
appears in an earlier document. An edited passage is found through any seed whose first occurrence is in its source.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rowtide.llm.alignment import (
    Alignment,
    TruncationFlags,
    ExcerptTooShortError,
    align,
    allowed_edits,
    can_extend,
    make_prune_predicate,
    has_enough_common_words,
    drop_shifted_alignments,
)
from rowtide.llm.chaining import Match, find_collinear_chains
from rowtide.llm.documents import to_keyed_rows
from rowtide.llm.exact_windows import (
    REPEAT_DTYPE,
    SPAN_DTYPE,
    find_repeats,
    find_candidate_spans,
)
from rowtide.llm.packs import (
    PACK_SCHEMA,
    repartition_by_bucket,
    partition_records,
    group_offsets,
    concat_packs,
    make_records,
    sort_records,
    iter_pack_groups,
)
from rowtide.llm.screening import (
    SKETCHES_PART,
    Sketches,
    any_per_document_pair,
    lcs_length,
    may_chain,
    sketch_packs,
)
from rowtide.llm.seeding import (
    ANCHOR_DTYPE,
    MATCH,
    build_anchor_packs,
    bucket_count,
    merge_anchors,
)
from rowtide.llm.tasks import (
    make_arrow_udf,
    map_partitions,
    map_partitions_to_rows,
    map_to_rows,
    iter_text_batches,
)
from rowtide.llm.words import Words
from rowtide.operators.joins import salted_join, union_all
from rowtide.store.scratch import ScratchSpace, materialize, shuffles_released

# Excerpts extend at least this many words past their chain, with bounds rounded to a multiple of it, so that near
# duplicates of one source request only a few distinct excerpts from it.
_FLANK_WORDS = 32
# Each fetch scans the corpus, so a flank that was too short grows by this factor to limit retries.
_FLANK_GROWTH = 32
_MAX_POSITION = (1 << 31) - 1
# Large shuffles run in multiple passes to limit disk usage: one extra pass per _PASS_BYTES of text, up to _MAX_PASSES.
_PASS_BYTES, _MAX_PASSES = 256 << 20, 3

# Part ids within a bucket: passages sort before the window anchors, and the other parts sort after the sketches.
_PASSAGES, _PROBES, _MATCHES, _SUSPECTS = range(4)

_REPEAT_SCHEMA = (
    "doc_id long, start int, end int, source_id long, source_start int, source_end int"
)
_PLAN_SCHEMA = """
    regions array<struct<
        doc_id: long, start: int, end: int, source_id: long, source_start: int, source_end: int,
        chains: array<array<int>>>>,
    suspects array<struct<doc_id: long, start: int, end: int>>"""
_EXCERPT_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, role string, text binary"
)
_OUTCOME_SCHEMA = """
    doc_id long, text_hash long, source_id long, start int, end int, source_start int, source_end int, edits int,
    chains array<array<int>>"""

Span = tuple[int, int]


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds: a passage needs at least `min_words` words and 1 - edits / words >= `min_identity`.

    Words are split on ASCII whitespace, with A-Z lowercased. `seed_words` is the length of the long, sampled
    seeds. The short seed length is derived from the other two settings.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 12

    def __post_init__(self):
        if not 0 < 2 * self.seed_words - 1 <= self.min_words:
            raise ValueError(
                "a passage must have at least 2 * seed_words - 1 words to be sure of holding a seed"
            )

    @cached_property
    def short_seed_words(self) -> int:
        """Exact match length guaranteed in every passage: e edits split the other words into at most e + 1 runs."""
        edits = {
            size: allowed_edits(size, self.min_identity)
            for size in range(self.min_words, 2 * self.min_words + 1)
        }
        return max(
            1,
            min(
                self.seed_words, *(size // (count + 1) for size, count in edits.items())
            ),
        )

    @cached_property
    def flank_words(self) -> int:
        """Number of context words needed for an alignment to terminate within them if they are unrelated."""
        return max(_FLANK_WORDS, 3 * allowed_edits(self.min_words, self.min_identity))

    @cached_property
    def screened_words(self) -> int:
        """Number of words screened on each side of a match, equal to the bit width of an integer."""
        return 32 if self.flank_words <= 32 else 64


def find_repeated_passages(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return (doc_id, source_id, start, end, source_start, source_end, edits) for each passage and its earlier source.

    Positions are zero-based word offsets with exclusive ends. The source has a smaller id; repeats within one
    document are ignored. Passages can overlap. Rows with a null id are skipped, and among rows that share an id,
    only those with the lexicographically greatest text are used.
    """
    return _find_passages(documents, matching).drop("text_hash")


def remove_repeated_passages(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return (doc_id, text, n_removed_words, passages) for every row, with repeated passages removed from the text.

    See `find_repeated_passages` for the matching rules. Whitespace around a passage is preserved. Texts without
    passages, including nulls, are unchanged.
    """
    return _remove_passages(documents.select("doc_id", "text"), matching).select(
        "row.*", "n_removed_words", "passages"
    )


def drop_repeated_passages(
    documents: DataFrame,
    matching: MatchConfig = MatchConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` from each text, preserving all columns.

    Rows that lose all their words are dropped. For modified texts, `length_column` is set to the new character count.
    """
    df = _remove_passages(documents, matching).filter("NOT emptied")
    if length_column:
        length = when(col("n_removed_words") > 0, F.length("row.text")).otherwise(
            col("row")[length_column]
        )
        df = df.withColumn("row", col("row").withField(length_column, length))
    return df.select("row.*")


def _find_passages(documents: DataFrame, matching: MatchConfig) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), "text").dropna()
    with ScratchSpace(documents.sparkSession) as scratch, shuffles_released(
        documents.sparkSession
    ):
        n_bytes = _total_text_bytes(texts)
        pass_bytes = max(_PASS_BYTES, n_bytes // _MAX_PASSES + 1)
        plans = _plan_comparisons(texts, n_bytes, matching, pass_bytes, scratch)
        regions = plans.select(inline("regions"))
        candidates = plans.select(inline("suspects"))
        excerpts = _fetch_excerpts(
            texts,
            _sides(regions).union(candidates.withColumn("role", lit("suspect"))),
            scratch,
        )
        aligned = _find_aligned_passages(
            texts, regions, excerpts, matching, pass_bytes, scratch
        )
        exact = _find_exact_passages(
            excerpts.filter("role = 'suspect'"), aligned, matching, pass_bytes, scratch
        )
        best_match = F.min(
            struct("edits", "source_id", "source_start", "source_end")
        ).alias("closest")
        deduplicated = (
            aligned.unionByName(exact)
            .groupBy("doc_id", "text_hash", "start", "end")
            .agg(best_match)
        )
        columns = ["doc_id", "text_hash", "source_id", *Alignment._fields]
        return materialize(deduplicated.select("*", "closest.*").select(*columns))


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def _plan_comparisons(
    texts: DataFrame,
    n_bytes: int,
    matching: MatchConfig,
    pass_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the regions to align and the candidate spans that need an exhaustive window comparison."""
    windows = {matching.seed_words: matching.seed_words, matching.short_seed_words: 1}
    buckets = bucket_count(texts.sparkSession, n_bytes)
    n_passes = n_bytes // pass_bytes + 1
    with ScratchSpace(texts.sparkSession) as staging:
        anchors = build_anchor_packs(
            texts.withColumn("start", lit(0)), windows, buckets, n_passes, staging
        )
        sketches = staging.write(
            map_partitions(texts, partial(sketch_packs, buckets=buckets), PACK_SCHEMA)
        )
        by_document = repartition_by_bucket(sketches.union(anchors), buckets)
        matches = map_partitions(
            by_document, partial(_build_match_packs, matching, buckets), PACK_SCHEMA
        )
        by_source = repartition_by_bucket(sketches.union(matches), buckets)
        return scratch.write(
            map_partitions_to_rows(
                by_source, partial(_build_plan_rows, matching), _PLAN_SCHEMA
            )
        )


def _probe_dtype(matching: MatchConfig) -> np.dtype:
    """Return the dtype of a *probe*: a match plus a sketch of its context, shuffled to the source's bucket."""
    return np.dtype([("match", MATCH), ("around", "u1", (2, matching.screened_words))])


def _build_match_packs(
    matching: MatchConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packs of candidate spans, matches that always need alignment, and probes for the remaining matches."""
    for part, packs in iter_pack_groups(batches):
        if part == SKETCHES_PART:
            sketches = Sketches(packs, matching.screened_words)
            continue
        matches = merge_anchors(
            np.frombuffer(b"".join(packs), ANCHOR_DTYPE), matching.short_seed_words
        )
        candidates = find_candidate_spans(
            matches, matching.short_seed_words, matching.min_words
        )
        yield partition_records(
            candidates,
            np.full(len(candidates), matches["doc_id"][0]),
            buckets,
            _SUSPECTS,
        )

        matches = matches.compress(matches["doc_id"] != matches["source_id"])
        matches = sort_records(matches, "doc_id", "source_id", "source_start")
        is_long = matches["length"] >= matching.min_words
        must_align = any_per_document_pair(
            matches,
            is_long | may_chain(matches) | sketches.is_ambiguous(matches["doc_id"]),
        )
        to_align = matches.compress(must_align)
        to_screen = matches.compress(~must_align)
        probes = make_records(
            _probe_dtype(matching),
            to_screen,
            sketches.around(
                to_screen["doc_id"], to_screen["start"], to_screen["length"]
            ),
        )
        yield partition_records(to_align, to_align["doc_id"], buckets, _MATCHES)
        yield partition_records(probes, to_screen["source_id"], buckets, _PROBES)


def _build_plan_rows(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield (regions, suspects) rows in which one of the two lists is empty."""
    for part, packs in iter_pack_groups(batches):
        if part == SKETCHES_PART:
            sketches = Sketches(packs, matching.screened_words)
        elif part == _SUSPECTS:
            yield from (
                ([], [span])
                for pack in packs
                for span in np.frombuffer(pack, SPAN_DTYPE).tolist()
            )
        else:
            for data in concat_packs(packs):
                matches = (
                    _screen_probes(data, sketches, matching)
                    if part == _PROBES
                    else np.frombuffer(data, MATCH)
                )
                for start, end in pairwise(
                    group_offsets(matches, "doc_id", "source_id").tolist()
                ):
                    group = matches[start:end].tolist()
                    yield _build_regions(
                        *group[0][:2],
                        [Match._make(match[2:]) for match in group],
                        matching,
                    ), []


def _screen_probes(
    data: bytes, source_sketches: Sketches, matching: MatchConfig
) -> np.ndarray:
    """Return the matches in packed probes, dropping document pairs where no match can extend into a passage."""
    probes = np.frombuffer(data, _probe_dtype(matching))
    matches = probes["match"]
    limits = (matching.min_identity, matching.min_words, matching.screened_words)
    source_context = source_sketches.around(
        matches["source_id"], matches["source_start"], matches["length"]
    )
    may_extend = has_enough_common_words(
        matches["length"], *lcs_length(probes["around"], source_context).T, *limits
    )
    return matches.compress(
        any_per_document_pair(
            matches, may_extend | source_sketches.is_ambiguous(matches["source_id"])
        )
    )


def _build_regions(
    doc_id: int, source_id: int, matches: list[Match], matching: MatchConfig
) -> list[tuple]:
    """Return span pairs to fetch, with their chains as flat lists. Chains close in both texts share a region."""
    regions = []
    previous_spans = None
    flank = matching.flank_words
    for chain in sorted(
        find_collinear_chains(matches, overlap=matching.short_seed_words - 1)
    ):
        first, last = chain[0], chain[-1]
        spans = _pad_span(first.start, last.end, flank), _pad_span(
            first.source_start, last.source_end, flank
        )
        if spans != previous_spans:
            merged = (
                [
                    span
                    for pair in zip(regions[-1][0], spans)
                    for span in _merge_spans(pair)
                ]
                if regions
                else []
            )
            if len(merged) == len(spans):
                regions[-1][0] = merged
            else:
                regions.append([spans, []])
        regions[-1][1].append([value for match in chain for value in match])
        previous_spans = spans
    return [
        (doc_id, *span, source_id, *source_span, chains)
        for (span, source_span), chains in regions
    ]


def _pad_span(start: int, end: int, flank: int) -> Span:
    return max(0, start // flank - 1) * flank, min(
        (end // flank + 2) * flank, _MAX_POSITION
    )


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _sides(regions: DataFrame) -> DataFrame:
    """Unpivot each region into two (doc_id, start, end, role) rows, one per span."""
    stack_args = (
        "doc_id, start, end, 'own', source_id, source_start, source_end, 'source'"
    )
    return regions.selectExpr(f"stack(2, {stack_args}) AS (doc_id, start, end, role)")


def _fetch_excerpts(
    texts: DataFrame, requests: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Fetch the normalized words of each requested span. Requests are grouped so that each text is joined only once."""
    spans_by_doc = requests.groupBy("doc_id").agg(
        collect_set(struct("start", "end", "role")).alias("spans")
    )
    # Materialize the ids so Spark knows their size. If small, they are broadcast and no other texts are shuffled.
    requested_texts = texts.join(
        scratch.write(requests.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    deduplicated = requested_texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    joined = deduplicated.join(spans_by_doc.hint("merge"), "doc_id").withColumn(
        "text_hash", xxhash64("text")
    )
    return scratch.write(map_to_rows(joined, _extract_excerpts, _EXCERPT_SCHEMA))


def _extract_excerpts(batch: pa.RecordBatch) -> Iterator[tuple]:
    for row_slice, texts in iter_text_batches(batch["text"]):
        words = Words.of(texts)
        for index, row in enumerate(batch.drop_columns("text")[row_slice].to_pylist()):
            offsets = words.offsets[words.bounds[index] : words.bounds[index + 1] + 1]
            for role in ("own", "source", "suspect"):
                spans = [
                    (span["start"], span["end"])
                    for span in row["spans"]
                    if span["role"] == role
                ]
                for start, end in (
                    _merge_spans(spans) if role == "suspect" else sorted(spans)
                ):
                    byte_start, byte_end = offsets.take((start, end), mode="clip")
                    yield row["doc_id"], row["text_hash"], start, end, role, words.data[
                        byte_start:byte_end
                    ].tobytes()


def _find_aligned_passages(
    texts: DataFrame,
    regions: DataFrame,
    excerpts: DataFrame,
    matching: MatchConfig,
    pass_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the passages in all regions, widening each until no alignment reaches its edge or it covers both texts."""
    passages, flank = [], matching.flank_words
    while True:
        flank *= _FLANK_GROWTH
        n_passes = min(
            _MAX_PASSES,
            _total_text_bytes(excerpts.filter("role = 'own'")) // pass_bytes + 1,
        )
        outcomes = _process_regions(
            regions,
            excerpts,
            partial(_align_regions, matching, flank),
            n_passes,
            scratch,
        )
        passages.append(outcomes.filter("chains IS NULL").drop("chains"))
        regions = outcomes.filter("chains IS NOT NULL").drop("text_hash", "edits")
        if regions.isEmpty():
            return union_all(passages)
        excerpts = _fetch_excerpts(texts, _sides(regions), scratch)


def _process_regions(
    regions: DataFrame,
    excerpts: DataFrame,
    func: Callable,
    n_passes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Join each region with its two excerpts and apply `func`, splitting the work into `n_passes` passes."""
    span_keys = ["doc_id", "start", "end"]
    source_keys = ["source_id", "source_start", "source_end"]
    source_excerpts = (
        excerpts.filter("role = 'source'")
        .select(*span_keys, "text")
        .toDF(*source_keys, "source_text")
    )

    def run_pass(pass_index: int) -> DataFrame:
        in_pass = pmod(xxhash64("doc_id"), lit(n_passes)) == pass_index
        pass_regions = regions.filter(in_pass)
        doc_excerpts = excerpts.filter("role = 'own'").filter(in_pass).drop("role")
        key_counts = pass_regions.groupBy(*source_keys).count()
        joined = salted_join(
            pass_regions.join(doc_excerpts, span_keys),
            source_excerpts,
            source_keys,
            span_keys,
            "inner",
            counts=key_counts,
        )
        return scratch.write(map_to_rows(joined, func, _OUTCOME_SCHEMA))

    return union_all(map(run_pass, range(n_passes)))


def _align_regions(
    matching: MatchConfig, next_flank: int, batch: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield each region's passages, or a widened region with its `chains` to retry if an excerpt is too short."""
    regions = batch.drop_columns("chains").to_pylist()
    for region, chains in zip(regions, batch["chains"].to_numpy(zero_copy_only=False)):
        region["chains"] = [chain.tolist() for chain in chains]
        ids = region["doc_id"], region["text_hash"], region["source_id"]
        try:
            outcomes = [
                (*ids, *passage, None) for passage in _align_chains(region, matching)
            ]
        except ExcerptTooShortError:
            span = _pad_span(region["start"], region["end"], next_flank)
            source_span = _pad_span(
                region["source_start"], region["source_end"], next_flank
            )
            outcomes = [(*ids, *span, *source_span, None, region["chains"])]
        yield from outcomes


def _align_chains(region: dict, matching: MatchConfig) -> Iterator[tuple]:
    """Yield the passages along a region's chains, skipping chains that the previous passage covers in both texts."""
    words = region["text"].split()
    source_words = region["source_text"].split()
    offset = region["start"]
    source_offset = region["source_start"]
    truncated_before = TruncationFlags(offset > 0, source_offset > 0)
    truncated_after = TruncationFlags(
        offset + len(words) == region["end"],
        source_offset + len(source_words) == region["source_end"],
    )
    limits = (matching.min_identity, matching.min_words)
    alignments = []
    should_prune = make_prune_predicate(
        words, source_words, *limits, truncated_before, truncated_after
    )
    for flat_chain in region["chains"]:
        if len(flat_chain) == 3 and should_prune(
            flat_chain[0] - offset, flat_chain[1] - source_offset, flat_chain[2]
        ):
            continue
        chain = [
            Match(
                flat_chain[i] - offset,
                flat_chain[i + 1] - source_offset,
                flat_chain[i + 2],
            )
            for i in range(0, len(flat_chain), 3)
        ]
        if (
            alignments
            and alignments[-1].holds(chain[0])
            and alignments[-1].holds(chain[-1])
        ):
            continue
        if len(chain) > 1 or can_extend(
            words, source_words, chain[0], *limits, near=matching.flank_words
        ):
            alignments.extend(
                align(
                    words,
                    source_words,
                    chain,
                    *limits,
                    truncated_before,
                    truncated_after,
                )
            )
    for start, end, source_start, source_end, edits in drop_shifted_alignments(
        words, source_words, alignments, matching.min_words
    ):
        yield start + offset, end + offset, source_start + source_offset, source_end + source_offset, edits


def _find_exact_passages(
    candidates: DataFrame,
    aligned: DataFrame,
    matching: MatchConfig,
    pass_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find passages made of consecutive windows that also occur in an earlier candidate span.

    A window inside an aligned passage is removed anyway. It can be the source of other windows but needs none itself.
    """
    texts = candidates.select("doc_id", "start", "text")
    n_bytes = _total_text_bytes(candidates)
    buckets = bucket_count(candidates.sparkSession, n_bytes)
    n_passes = n_bytes // pass_bytes + 1
    anchors = build_anchor_packs(
        texts, {matching.min_words: 1}, buckets, n_passes, scratch
    )
    passages = map_partitions(
        aligned.select(*SPAN_DTYPE.names),
        partial(_build_passage_packs, buckets),
        PACK_SCHEMA,
    )
    repeats = map_partitions(
        repartition_by_bucket(passages.union(anchors), buckets),
        partial(_find_partition_repeats, matching),
        _REPEAT_SCHEMA,
    )
    return repeats.withColumn("edits", lit(0)).join(
        candidates.select("doc_id", "text_hash").distinct(), "doc_id"
    )


def _build_passage_packs(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = make_records(
            SPAN_DTYPE, *(column.to_numpy() for column in batch.columns)
        )
        yield partition_records(spans, spans["doc_id"], buckets, _PASSAGES)


def _find_partition_repeats(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the exact repeats in each bucket of a partition.

    Stale passages from an earlier bucket are harmless: they belong to other documents, so they cover no window.
    """
    passages = np.empty(0, SPAN_DTYPE)
    for part, packs in iter_pack_groups(batches):
        if part == _PASSAGES:
            passages = np.frombuffer(b"".join(packs), SPAN_DTYPE)
        else:
            repeats = find_repeats(
                np.frombuffer(b"".join(packs), ANCHOR_DTYPE),
                passages,
                matching.min_words,
            )
            yield pa.record_batch(
                {name: repeats[name].copy() for name in REPEAT_DTYPE.names}
            )


def _remove_passages(documents: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return (row, n_removed_words, emptied, passages), with the passages removed from `row.text`."""
    passage = struct("start", "end", "source_id", "source_start", "source_end", "edits")
    passages_by_doc = _find_passages(documents, matching).groupBy(
        struct("doc_id", "text_hash").alias("key")
    )
    passages_by_doc = passages_by_doc.agg(
        sort_array(collect_list(passage)).alias("passages")
    )
    strip_udf = make_arrow_udf(
        _cut_out, "struct<text: binary, n_removed_words: long, emptied: boolean>"
    )
    affected_text = when(isnotnull("passages"), col("row.text"))
    # Wrap the UDF in explode so it runs once. As a plain column it would be re-evaluated for each filter that uses it.
    stripped = explode(array(strip_udf(affected_text, "passages")))
    df = (
        to_keyed_rows(documents)
        .join(passages_by_doc, "key", "left")
        .withColumn("cut", stripped)
    )
    return df.select(
        col("row")
        .withField("text", coalesce(col("cut.text").cast("string"), "row.text"))
        .alias("row"),
        "cut.n_removed_words",
        "cut.emptied",
        coalesce("passages", array()).alias("passages"),
    )


def _cut_out(texts: pa.Array, passages: pa.ListArray) -> Iterator[pa.StructArray]:
    for row_slice, text_batch in iter_text_batches(texts):
        words = Words.of(text_batch)
        word_ends = words.origins + np.diff(words.offsets) - 1
        stripped_texts = []
        n_removed = np.zeros(len(text_batch), np.int64)
        for index, (text, doc_passages) in enumerate(
            zip(text_batch.to_pylist(), passages[row_slice].to_pylist())
        ):
            parts = []
            cursor = 0
            first_word = words.bounds[index]
            for start, end in _merge_spans(
                (passage["start"], passage["end"]) for passage in doc_passages or ()
            ):
                parts.append(text[cursor : words.origins[first_word + start]])
                cursor = word_ends[first_word + end - 1]
                n_removed[index] += end - start
            stripped_texts.append(
                b"".join(parts) + text[cursor:] if doc_passages else None
            )
        yield pa.StructArray.from_arrays(
            [
                pa.array(stripped_texts, pa.binary()),
                n_removed,
                (n_removed > 0) & (n_removed == words.counts),
            ],
            ["text", "n_removed_words", "emptied"],
        )
