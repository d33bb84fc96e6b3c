import gzip
from collections import Counter
from datetime import datetime, timezone

from rowtide.llm import queries, warc
from tests.comparison import assert_same
from tests.llm.corpus_data import run_corpus_sql, with_clashing_columns


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(3)
    )


def test_query_matches_reference_sql(spark, sample):
    assert_same(
        queries.archived_pages(spark, str(sample)),
        run_corpus_sql(sample, "archived_pages"),
    )


def test_edge_case_pages_round_trip_and_revisits_resolve(spark, tmp_path):
    # The synthetic data includes a payload and a URL that mimic WARC record framing.
    large_payload = "é" * 500
    small_payload = "x" * 999
    framing_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [
        (1, "http://a.test/1", large_payload),
        (1, "http://a.test/1", large_payload),
        (None, "http://a.test/none", large_payload),
        (9, "http://a.test/9", large_payload),
        (2, None, small_payload),
        (3, "http://a.test/ü b\r\nWARC-Type: revisit", small_payload),
        (4, "", None),
        (5, "http://a.test/5", framing_payload),
        (6, "http://a.test/6", "long " * 2_000_000),
    ]
    archive_dir = tmp_path / "web archive"
    warc.write_archive(
        make_pages_df(spark, rows),
        str(archive_dir),
        datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc),
    )
    index_df = warc.read_index(spark, str(archive_dir))
    pages = warc.read_pages(index_df, str(archive_dir)).collect()
    assert Counter(
        (page.page_id, page.record_type, page.refers_to, page.payload) for page in pages
    ) == Counter(
        (
            page_id,
            *(("revisit", 9) if page_id in (1, None) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, _, html in rows
    )
    (revisit,) = warc.read_pages(
        index_df.filter("url LIKE '%/none'"), str(archive_dir)
    ).collect()
    assert revisit == (None, "http://a.test/none", "revisit", 9, large_payload.encode())

    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert archive_bytes.count(b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n") == len(rows)
    assert (
        archive_bytes.count(b"\r\nWARC-Type: revisit\r\n") == 3
        and archive_bytes.count(large_payload.encode()) == 1
    )
    for entry in index_df.collect():
        gzip_member = (archive_dir / entry.file).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )


def test_heavily_duplicated_payload_is_stored_once(spark, tmp_path):
    html_expr = "repeat(string(sign(id)), 400) AS html"
    pages_df = spark.range(12_000).selectExpr(
        "id AS page_id", "string(id) AS url", html_expr
    )
    archive_dir = str(tmp_path / "hot")
    warc.write_archive(pages_df, archive_dir)
    actual = (
        warc.read_pages(warc.read_index(spark, archive_dir), archive_dir)
        .groupBy("refers_to", "payload")
        .count()
        .collect()
    )
    assert set(actual) == {
        (None, b"0.0" * 400, 1),
        (None, b"1.0" * 400, 1),
        (11_999, b"1.0" * 400, 11_998),
    }


def test_empty_table(spark, tmp_path):
    archive_dir = str(tmp_path / "empty")
    warc.write_archive(make_pages_df(spark, []), archive_dir)
    assert (
        warc.read_pages(warc.read_index(spark, archive_dir), archive_dir).collect()
        == []
    )


def test_coalesces_nearby_ranges_up_to_max_read_size():
    distant_offset = 31 + warc.MAX_GAP_BYTES
    max_length = warc.MAX_READ_BYTES
    ranges = [
        (0, 10),
        (0, 10),
        (20, 10),
        (distant_offset, 10),
        (distant_offset + 10, max_length),
    ]
    assert list(warc.coalesce_ranges(ranges)) == [ranges[:3], ranges[3:4], ranges[4:]]
