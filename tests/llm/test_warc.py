import gzip
import hashlib
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from riskframe.llm.queries import archive_round_trip
from riskframe.llm.queries_sql import ARCHIVED_PAGES
from riskframe.llm.warc import list_archived_pages, write_warc
from riskframe.llm.warc_reader import read_warc
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def build_warc_record(payload):
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: a\r\n b\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return header + payload + b"\r\n\r\n"


def gzip_without_compression(data):
    """Return an uncompressed gzip member, so the input bytes appear verbatim in the output."""
    return gzip.compress(data, compresslevel=0)


@pytest.mark.parametrize(
    "wrap, split_bytes", [(bytes, 10**6), (bytes, 97), (gzip_without_compression, 150)]
)
def test_reader_ignores_records_embedded_in_payloads(
    spark, tmp_path, wrap, split_bytes
):
    # The payloads embed fake records: complete ones, one that ends with its enclosing record, and a truncated one.
    fake_record = wrap(build_warc_record(b"forged"))
    payloads = [
        b"first",
        fake_record * 9,
        b"x" * 200 + fake_record[:-4],
        b"",
        build_warc_record(b"y" * 500)[:80],
        bytes(range(256)),
    ] * 2
    records = [wrap(build_warc_record(payload)) for payload in payloads]
    (tmp_path / "with space.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    result_df = read_warc(spark, str(tmp_path), split_bytes).selectExpr(
        "offset", "headers['x-note']", "payload"
    )
    offsets = accumulate(map(len, records), initial=0)
    assert_rows(
        result_df,
        [(offset, "a b", payload) for offset, payload in zip(offsets, payloads)],
    )


@pytest.mark.parametrize("n_whole", [0, 3])
def test_corrupt_file_raises_with_filename_and_offset(spark, tmp_path, n_whole):
    valid_record = build_warc_record(b"payload")
    (tmp_path / "cut.warc").write_bytes(
        valid_record * n_whole + valid_record[:-9] + valid_record
    )
    with pytest.raises(
        PythonException, match=f"cut.warc is damaged.* {n_whole * len(valid_record)}"
    ):
        read_warc(spark, str(tmp_path), 200).collect()


def test_round_trip_preserves_edge_case_pages_and_stores_duplicates_as_revisits(
    spark, tmp_path, as_if_huge
):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        (page_id, f"http://a.test/{'p' * 5000}", text)
        for page_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, None, small_html),
        (21, "", small_html),
        (22, "http://a.test/\r\nWARC-Type: x", build_warc_record(b"\r\n\r\n").decode()),
    ]
    rows += [(30, "http://a.test/", large_html)] * 2
    revisits = [
        (page_id, "http://b.test/", large_html) for page_id in (None, *range(31, 70))
    ]
    archive_dir = str(tmp_path / "archive")
    write_warc(
        with_clashing_columns(
            create_documents_df(spark, rows + revisits, PAGE_SCHEMA), "digest", "id"
        ),
        archive_dir,
    )

    def build_page_metadata(page_id, _, html):
        payload = (html or "").encode()
        return (
            None if page_id is None else str(page_id),
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )

    records_df = read_warc(spark, archive_dir, 30_000)
    expected = [(*build_page_metadata(*row), "response", None) for row in rows]
    expected += [(*build_page_metadata(*row), "revisit", "30") for row in revisits]
    assert_rows(list_archived_pages(records_df).drop("url"), expected)
    assert records_df.where(
        "headers['warc-type'] = 'revisit' AND length(payload) > 0"
    ).isEmpty()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(create_documents_df(spark, [], PAGE_SCHEMA), str(tmp_path / "archive"))
    assert (
        list_archived_pages(read_warc(spark, str(tmp_path / "archive"))).collect() == []
    )


def test_query_matches_reference_sql(spark, data_dir, duck):
    assert_matches_sql(archive_round_trip(spark, data_dir), duck, ARCHIVED_PAGES)
