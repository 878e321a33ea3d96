"""Test that the WARC archive deduplicates payloads and round-trips every record exactly."""

import gzip
import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from stargauge.llm import jobs, warc
from stargauge.sources.tables import create_small_dataframe
from tests.llm.samples import (
    make_edge_case_pages,
    read_rows,
    count_row_occurrences,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def archive(spark, odd_corpus, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("warc") / "archive")
    warc.archive_pages(
        spark.read.parquet(f"{odd_corpus}/pages.parquet"), archive_dir, 1
    )
    return archive_dir


def split_records(data: bytes) -> list[bytes]:
    """Split a WARC file into records using Content-Length headers, as a standard reader would."""
    records = []
    while data:
        header = data[: data.index(b"\r\n\r\n") + 4]
        end = len(header) + int(re.search(rb"\r\nContent-Length: (\d+)", header)[1]) + 4
        assert header.startswith(b"WARC/1.1\r\n") and data[end - 4 : end] == b"\r\n\r\n"
        records, data = [*records, data[:end]], data[end:]
    return records


def test_report_matches_brute_force(spark, corpus):
    pages = [
        (page_id, (html or "").encode())
        for page_id, _, html in read_rows(corpus, "pages", 3)
    ]
    expected = Counter()
    for page_id, payload in pages:
        first_id = min(
            (
                i
                for i, other_payload in pages
                if other_payload == payload and i is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None) if page_id == first_id else ("revisit", first_id)
        )
        expected[
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    assert count_row_occurrences(jobs.archive_pages(spark, corpus)) == expected


def test_deduplicates_payloads_and_skips_revisit_records_for_small_payloads(
    spark, archive
):
    stored_payloads = pq.read_table(f"{archive}/payloads")["payload"].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(html or "").encode() for *_, html in make_edge_case_pages()}
    )
    empty_payload_rows = (
        warc.read_archive(spark, archive).filter("length(payload) = 0").collect()
    )
    assert [b"WARC-Type: response" in row.record for row in empty_payload_rows] == [
        True,
        True,
    ]


def test_records_round_trip_through_export_and_import(
    spark, archive, tmp_path, without_broadcast
):
    records_df = warc.read_archive(spark, archive)
    warc.export_warc_files(records_df, str(tmp_path / "files"))
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "files").glob("*.gz")
    ]
    exported = [(record,) for data in file_contents for record in split_records(data)]
    assert Counter(exported) == count_row_occurrences(records_df, "record")

    exported.append(
        (b"WARC/1.0\r\nx:  \xff \r\nContent-Length: 3\r\n\r\n\x00\xfe\n\r\n\r\n",)
    )
    reimport_dir = str(tmp_path / "again")
    warc.archive_records(
        create_small_dataframe(spark, [*exported, (None,)], "record binary"),
        reimport_dir,
    )
    assert count_row_occurrences(
        warc.read_archive(spark, reimport_dir), "record"
    ) == Counter(exported)


def test_corrupted_payload_raises_on_read(spark, archive, tmp_path):
    spark.read.parquet(f"{archive}/headers").write.parquet(str(tmp_path / "headers"))
    # Deliberately corrupt the payloads for this test.
    corrupted_df = spark.read.parquet(f"{archive}/payloads").selectExpr(
        "address", "X'00' AS payload"
    )
    corrupted_df.write.parquet(str(tmp_path / "payloads"))
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_archive_ignores_extra_columns(spark, odd_corpus, archive, tmp_path):
    pages_df = add_conflicting_columns(
        spark.read.parquet(f"{odd_corpus}/pages.parquet")
    )
    extra_cols = {
        name: lit(name)
        for name in ("payload", "header", "digest", "record", "first_id")
    }
    warc.archive_pages(pages_df.withColumns(extra_cols), f"{tmp_path}/archive", 1)
    actual_df, expected_df = (
        warc.read_archive(spark, path) for path in (f"{tmp_path}/archive", archive)
    )
    assert count_row_occurrences(actual_df) == count_row_occurrences(expected_df)
