import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from rowtide.operators import joins, lookups
from rowtide.operators.joins import salted_join
from rowtide.operators.lookups import filter_by_keys
from tests.comparison import assert_same


def make_skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a third have a null key."""
    return spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(spark, how):
    right_df = spark.range(800).selectExpr(
        "nullif(id % 400, 7) AS key", "id AS payload"
    )
    joined_df = salted_join(
        make_skewed_df(spark), right_df, ["key"], ["id"], how, rows_per_slice=50
    )
    assert_same(joined_df, make_skewed_df(spark).join(right_df, "key", how))


@pytest.mark.parametrize("rows_per_slice, is_sliced", [(1999, True), (2004, False)])
def test_salting_is_skipped_when_hottest_key_fits_one_bucket(
    spark, capsys, rows_per_slice, is_sliced
):
    right_df = spark.range(400).selectExpr("id AS key", "-id AS payload")
    joined_df = salted_join(
        make_skewed_df(spark),
        right_df,
        ["key"],
        ["id"],
        busiest=2004,
        rows_per_slice=rows_per_slice,
    )
    joined_df.explain()
    assert ("_slice" in capsys.readouterr().out) == is_sliced
    assert_same(joined_df, make_skewed_df(spark).join(right_df, "key", "left"))


def test_keys_beyond_salted_key_limit_are_joined_unsalted(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SLICED_KEYS", 3)
    right_df = spark.range(400).selectExpr("id AS key", "-id AS payload")
    joined_df = salted_join(
        make_skewed_df(spark), right_df, ["key"], ["id"], rows_per_slice=2
    )
    assert_same(joined_df, make_skewed_df(spark).join(right_df, "key", "left"))


def test_hot_and_null_keys_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    right_df = session.range(400).selectExpr("id AS key")
    joined_df = salted_join(
        make_skewed_df(session), right_df, ["key"], ["id"], rows_per_slice=20
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 6000 / 5


@pytest.mark.parametrize("broadcast_limit", [0, 100])
@pytest.mark.parametrize("keys", [[], [None], [0, 0, 499], [4, None, 9999]])
def test_filter_by_keys(spark, monkeypatch, broadcast_limit, keys):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", broadcast_limit)
    keys_df = spark.range(1).select(
        explode(lit(keys).cast("array<bigint>")).alias("key")
    )
    actual = filter_by_keys(make_skewed_df(spark), keys_df).collect()
    assert sorted(row.id for row in actual) == [
        row.id for row in make_skewed_df(spark).collect() if row.key in keys
    ]


def test_filter_by_keys_with_extra_join_condition(spark):
    keys_df = spark.sql("VALUES (0, 5990), (4, 0), (4, 3000) AS wanted(key, since)")
    filtered_df = filter_by_keys(
        make_skewed_df(spark), keys_df, col("id") >= col("since")
    )
    assert_same(
        filtered_df, make_skewed_df(spark).filter("key = 4 OR (key = 0 AND id >= 5990)")
    )


@pytest.mark.parametrize(
    "reach, broadcast_limit", [(300, 10), (300, 10**6), (30_000, 10**6)]
)
def test_filter_by_keys_matches_sparse_keys_at_any_cardinality(
    spark, monkeypatch, reach, broadcast_limit
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", broadcast_limit)
    df = spark.range(-reach, reach).selectExpr(
        "id * id * id * 1000 AS key", "nullif(id % 7, 0) AS part"
    )
    df = df.union(spark.sql(f"VALUES ({-(2**63)}, 1L), ({2**63 - 1}, 1L), (NULL, 1L)"))
    keys_df = df.filter("part IS NULL OR part < 3")
    assert_same(filter_by_keys(df, keys_df), keys_df)


def test_log_position_lookup_pushes_down_offset_filters_per_partition(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    positions_df = session.range(3000).selectExpr(
        "int(id % 3) AS log_partition", "id div 3 AS log_offset"
    )
    positions_df.write.parquet(str(tmp_path / "positions"))
    keys_df = session.sql(
        "VALUES (0, 10L), (0, 12L), (2, 990L), (2, 1000L) AS wanted(log_partition, log_offset)"
    )
    filtered_df = filter_by_keys(
        session.read.parquet(str(tmp_path / "positions")), keys_df
    )
    assert sorted(filtered_df.collect()) == [(0, 10), (0, 12), (2, 990)]
    filtered_df.explain()
    pushed_filters = capsys.readouterr().out.partition("PushedFilters")[2]
    assert (
        "In(log_offset, [10,12]" in pushed_filters
        and "GreaterThanOrEqual(log_partition,2)" in pushed_filters
    )
