"""Tests that WARC archives are read back completely, regardless of split size."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from civiclake.llm.warc import read_archives, write_archives
from civiclake.llm.warc_members import CorruptArchiveError, read_records_in_range
from civiclake.runtime import create_small_df
from tests.llm.support import generate_prose, with_clashing_columns
from tests.support import collect_sorted_rows


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_small_df(
            spark, rows, "page_id bigint, url string, html string"
        ).repartition(3)
    )


def member(block, level=6):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_record_blocks(archive, split_bytes):
    offsets = range(0, len(archive), split_bytes)
    splits = (
        read_records_in_range(
            pa.BufferReader(archive), start, start + split_bytes, "test"
        )
        for start in offsets
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize("split_bytes", [1, 2, 61, 10_000])
def test_each_record_is_read_once_despite_embedded_gzip_headers(split_bytes):
    # Synthetic payloads that mimic member boundaries: gzip magic bytes, a gzip file and an archive, stored verbatim.
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"WARC/"),
        member(b"inner") * 3,
        b"last",
    ]
    assert (
        read_record_blocks(
            b"".join(member(block, level=0) for block in blocks), split_bytes
        )
        == blocks
    )


def test_nested_archive_spanning_multiple_splits_is_read_as_one_record():
    rng = random.Random(8)
    blocks = [
        b"first",
        b"".join(member(rng.randbytes(9_000)) for _ in range(30)),
        b"last",
    ]
    assert (
        read_record_blocks(b"".join(member(block, level=0) for block in blocks), 50_000)
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [40, 10_000])
def test_corrupt_or_truncated_archive_raises(split_bytes):
    valid_archive = member(b"one") + member(b"two")
    for archive in (valid_archive + b"junk" + valid_archive, valid_archive[:-3]):
        with pytest.raises(CorruptArchiveError):
            read_record_blocks(archive, split_bytes)


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, like_a_cluster, tmp_path, min_bytes
):
    rng = random.Random(9)
    archive_dir = tmp_path / "with space"
    bodies = ["<p>hot</p>"] * 30 + [
        None,
        "",
        "é",
        "é",
        "\r\n\r\nWARC/1.1\r\n",
        generate_prose(rng, 40_000),
    ]
    bodies += [generate_prose(rng, 50) for _ in range(50)]
    rows = [
        (index - 5, f"https://example.org/{index}", html)
        for index, html in enumerate(bodies)
    ]
    rows += [
        rows[0],
        rows[-1],
        (None, None, "<p>hot</p>"),
        (500, "https://example.org/a b\r\nPage-ID: 1/é", "odd"),
    ]
    assert write_archives(
        make_pages_df(spark, rows), str(archive_dir), min_bytes
    ) == len(rows)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, body in rows
            if (body or "") == (html or "") and other_id is not None
        )
        is_revisit = page_id not in (None, canonical_id) and len(payload) >= min_bytes
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    records_df = read_archives(spark, str(archive_dir), split_bytes=3_000)
    actual = collect_sorted_rows(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert collect_sorted_rows(records_df.filter("page_id = 500"), "url") == [
        ("https://example.org/a%20b%0D%0APage-ID:%201/%C3%A9",)
    ]
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.glob("*.gz")
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)) == 0
    assert read_archives(spark, str(tmp_path)).isEmpty()
