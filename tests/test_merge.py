"""Tests that compare merges with sequential reference implementations."""

import random
from collections import Counter
from itertools import groupby

import pytest

from civiclake.operators import batch_merge
from civiclake.operators.gold import GoldTables
from civiclake.operators.merge import EVENT_MERGE, AmbiguousMergeError, MergeSpec
from civiclake.runtime import create_small_df
from civiclake.sources.tables import Table
from tests.support import assert_same_rows, event, events, collect_sorted_rows

MERGE = MergeSpec(key="id", updated=["place"], order="n")
SCHEMA = "id string, name string, place string"
TARGET = [("a", "first", "hall"), ("b", "second", None), (None, "keyless", "yard")]


@pytest.fixture
def stored(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["id"])
    table.overwrite(create_small_df(spark, TARGET, SCHEMA))
    return table


def merge_row_by_row(changes):
    rows = [list(row) for row in TARGET]
    change_feed = []
    for seq_no, key, name, place in sorted(changes):
        matched_row = next(
            (row for row in rows if key is not None and row[0] == key), None
        )
        if matched_row:
            change_feed.append(
                (
                    seq_no,
                    key,
                    "unchanged" if matched_row[2] == place else "update",
                    matched_row[2],
                    place,
                )
            )
            matched_row[2] = place
        else:
            change_feed.append((seq_no, key, "insert", None, place))
            rows.append([key, name, place])
    return rows, change_feed


def test_changes_are_applied_in_sequence_order(spark, stored, like_a_cluster):
    rng = random.Random(3)
    changes = [
        (
            seq_no,
            rng.choice(["a", "a", "a", "b", "c", "d", None]),
            f"name {seq_no}",
            rng.choice(["hall", "roof", None]),
        )
        for seq_no in rng.sample(range(-100, 10**12), 300)
    ]
    expected_rows, expected_feed = merge_row_by_row(changes)
    target_df = stored.read()
    changes_df = create_small_df(spark, changes, f"n bigint, {SCHEMA}")
    MERGE.changes_into(stored, changes_df)

    assert_same_rows(stored.read(), create_small_df(spark, expected_rows, SCHEMA))
    assert_same_rows(MERGE.apply(target_df, changes_df), stored.read())
    feed_schema = (
        "n bigint, id string, action string, old_place string, new_place string"
    )
    assert_same_rows(
        MERGE.change_feed(target_df, changes_df),
        create_small_df(spark, expected_feed, feed_schema),
    )


def test_batch_updates_matched_rows_and_inserts_unmatched_rows(spark, stored):
    batch = [
        ("a", "ignored", None),
        ("c", "one", "x"),
        ("c", "two", "y"),
        (None, "three", "z"),
    ]
    MERGE.batch_into(stored, create_small_df(spark, batch, SCHEMA))
    assert_same_rows(
        stored.read(),
        create_small_df(spark, [("a", "first", None), *TARGET[1:], *batch[1:]], SCHEMA),
    )


def test_batch_with_multiple_matches_for_target_row_is_rejected(spark, stored):
    with pytest.raises(AmbiguousMergeError, match="'a'"):
        MERGE.batch_into(stored, create_small_df(spark, [("a", "x", "y")] * 2, SCHEMA))
    assert_same_rows(stored.read(), create_small_df(spark, TARGET, SCHEMA))


def merge_batch_by_batch(changes):
    rows = [[*row, None, None] for row in TARGET]
    outcomes = []
    for batch_id, batch_changes in groupby(sorted(changes), lambda change: change[0]):
        batch_changes, existing_keys = list(batch_changes), {row[0] for row in rows} - {
            None
        }
        ambiguous_keys = [
            key
            for key, count in Counter(change[2] for change in batch_changes).items()
            if count > 1 and key in existing_keys
        ]
        outcomes += [(batch_id, False, key) for key in ambiguous_keys] or [
            (batch_id, True, None)
        ]
        for _, seq_no, key, name, place in [] if ambiguous_keys else batch_changes:
            if key not in existing_keys:
                rows.append([key, name, place, seq_no, batch_id])
            for row in rows:
                if key in existing_keys and row[0] == key:
                    row[2], row[4] = place, batch_id
    return rows, outcomes


@pytest.mark.parametrize("sweep_limit", [0, 1_000], ids=["in steps", "in one sweep"])
def test_merge_batches_matches_sequential_reference(
    spark, like_a_cluster, monkeypatch, sweep_limit
):
    monkeypatch.setattr(batch_merge, "CLAIMS_IN_ONE_SWEEP", sweep_limit)
    rng = random.Random(4)
    batch_keys = [
        (rng.randrange(-9, 30), rng.choice([*"abcdefghijklmnopqrstuvwxyz", None]))
        for _ in range(200)
    ]
    # Each of these batches contains duplicates of the key that the previous batch would insert.
    batch_keys += [
        (100 + i, f"k{i + offset}") for i in range(6) for offset in (0, 0, 1)
    ]
    changes = [
        (batch_id, -n, key, f"name {n}", rng.choice([f"hall {n}", None]))
        for n, (batch_id, key) in enumerate(batch_keys)
    ]
    expected_rows, expected_outcomes = merge_batch_by_batch(changes)

    changes = create_small_df(spark, changes, f"batch_id bigint, n bigint, {SCHEMA}")
    result = batch_merge.merge_batches(
        create_small_df(spark, TARGET, SCHEMA), changes, MERGE
    )
    assert_same_rows(
        result.rows,
        create_small_df(
            spark, expected_rows, f"{SCHEMA}, inserted_by bigint, last_batch_id bigint"
        ),
    )
    assert collect_sorted_rows(result.outcomes) == sorted(expected_outcomes)


def test_gold_refresh_drops_zero_count_cities_and_is_idempotent(spark, tmp_path):
    silver_df = events(spark, event(1, city="A"), event(2, city="B"))
    changes_df = events(
        spark,
        event(1, city="C"),
        event(1, city="B"),
        event(3, city=None),
        number="update_no",
    )
    gold = GoldTables(spark, str(tmp_path))
    gold.rebuild(silver_df)
    for _ in range(2):
        count_changes_df = gold.refresh(
            "events_by_city",
            EVENT_MERGE.transitions(silver_df, changes_df, "city"),
            "monday",
        )
        assert collect_sorted_rows(count_changes_df) == [
            (None, 0, 0, 0, 1, 1),
            ("A", 1, 0, 1, 0, 0),
            ("B", 1, 1, 0, 0, 2),
        ]
        assert collect_sorted_rows(gold.tables["events_by_city"].read()) == [
            (None, 1),
            ("B", 2),
        ]
