"""Tests for shuffle volume and storage compression in the daily run."""

import random

import pyarrow.parquet as pq

from civiclake.operators import messages
from civiclake.plans.lakehouse import Lakehouse
from civiclake.sources.tables import Table
from civiclake.sources.topics import FileTopic
from tests.support import event, events, moved_bytes, collect_sorted_rows


def test_small_merge_avoids_full_shuffle_of_silver(spark, tmp_path):
    # Use random titles so that the data compresses poorly.
    rng = random.Random(0)
    lakehouse = Lakehouse(spark, str(tmp_path))
    existing_records = [
        event(number, title=rng.randbytes(100).hex()) for number in range(3_000)
    ]
    lakehouse.load(events(spark, *existing_records, event(request_id=None)))
    changes_df = events(
        spark, event(7, venue="quay"), event(5_000, venue="quay"), number="update_no"
    )
    with moved_bytes(spark) as metrics:
        lakehouse.merge(changes_df)
    assert metrics["shuffled"] < metrics["written"] / 10
    silver_df = lakehouse.silver.read()
    assert silver_df.count() == 3_002
    assert collect_sorted_rows(silver_df.filter("venue = 'quay'"), "request_id") == [
        ("GOV-2026-0007",),
        ("GOV-2026-5000",),
    ]


def test_tables_and_topics_use_zstd_compression(spark, tmp_path):
    records_df = events(spark, event(1))
    Table(spark, str(tmp_path / "table")).overwrite(records_df)
    FileTopic(spark, str(tmp_path / "topic")).publish(messages.encode(records_df))
    for name in ("table", "topic"):
        footers = map(pq.read_metadata, (tmp_path / name).rglob("*.parquet"))
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
