"""Queries that run each operator on a folder of Parquet tables: documents, labels, benchmark, embeddings and pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
    struct,
)

from rowtide.llm import bpe, quality, warc
from rowtide.llm.decontamination import find_contamination
from rowtide.llm.simhash import cluster_near_duplicates
from rowtide.llm.substring_dedup import remove_repeated_passages
from rowtide.llm.token_counts import token_count
from rowtide.llm.token_files import read_token_files, write_token_files
from rowtide.llm.tokenizer_files import tokenizer_path
from rowtide.llm.top_k import quantized_terms, top_k
from rowtide.llm.url_filter import extract_alias_links, classify_urls
from rowtide.store.scratch import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
EXPORT_TOKENIZER = "word_bpe_49k.json"

CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 1

# (verdict, host, path)
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report what was removed."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count(
            "text", tokenizer_path(COUNTING_TOKENIZER), word_by_word=True
        ).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a model trained without the held-out labels."""
    features = quality.build_feature_table(read_table(spark, data_dir, "documents"))
    model = quality.fit_to_labels(features, training_labels(spark, data_dir))
    scores = features.select(
        "doc_id",
        held_out().alias("held_out"),
        model.score(col("features")).alias("score"),
    )
    return scores.withColumn(
        "predicted", (col("score") >= quality.SCORE_THRESHOLD).cast("int")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by quantised inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized_terms("embedding", 256).alias("terms")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    round_trip_col = bpe.round_trip("text", tokenizer_path(BPE_RANKS)).alias("coded")
    encoded = read_table(spark, data_dir, "documents").select("doc_id", round_trip_col)
    return encoded.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read them back and return each page's metadata."""
    archive_path = new_scratch_path(spark)
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_path)
    return warc.read_pages(warc.read_index(spark, archive_path), archive_path).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using `URL_RULES`, propagating blocks along the alias links that the pages declare."""
    pages = read_table(spark, data_dir, "pages")
    rules = [struct(*map(lit, rule)) for rule in URL_RULES]
    rules = spark.range(1).select(inline(array(*rules))).toDF("verdict", "host", "path")
    return classify_urls(pages, rules, extract_alias_links(pages)).drop("url")


def exported_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, read them back and return each document's metadata."""
    output_path = new_scratch_path(spark)
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents,
        output_path,
        tokenizer_path(EXPORT_TOKENIZER),
        END_OF_DOCUMENT,
        word_by_word=True,
    )
    exported = read_token_files(spark, output_path, packed=True)
    return exported.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
