"""Tests for record linkage, using brute-force pairwise comparison as the reference."""

import itertools
import random

from civiclake.operators.linking import resubmission_groups, spelling_groups
from civiclake.runtime import create_small_df
from tests.support import event, events, collect_sorted_rows


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_spellings_one_edit_apart_are_grouped_transitively(spark):
    rng = random.Random(4)
    long_name = "".join(rng.choices("abج", k=3_000))
    names = ["".join(rng.choices("aAجد😀 ", k=rng.randint(1, 6))) for _ in range(250)]
    names += [long_name, long_name + "x", long_name[:1_500] + "xy" + long_name[1_502:]]
    groups = {name: {name} for name in names}
    for a, b in itertools.combinations(groups, 2):
        if is_one_edit_apart(a, b):
            merged_group = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged_group, merged_group))

    def get_most_frequent_spelling(group):
        return min(group, key=lambda name: (-names.count(name), name))

    result_df = spelling_groups(
        create_small_df(spark, [(name,) for name in names], "entity string")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (name, names.count(name), get_most_frequent_spelling(group), len(group))
        for name, group in groups.items()
    )


def test_links_very_long_names(spark):
    long_name = "".join(random.Random(1).choices("abج\n", k=100_000))
    names = [
        long_name,
        long_name[:70_000] + long_name[70_001:],
        "xy" + long_name,
        "",
        "x",
    ]
    result_df = spelling_groups(
        create_small_df(spark, [(name,) for name in names], "entity string")
    )
    group_sizes = dict(collect_sorted_rows(result_df, "entity", "spellings"))
    assert [group_sizes[name] for name in names] == [2, 2, 1, 2, 2]


def test_revised_request_links_resubmissions_of_both_versions(spark):
    records = [
        event(3, title="a  b"),
        event(2, title="a\tb", start_date="03/09/2026"),
        event(2, title="revised"),
        event(1, title="revised", city="elsewhere"),
        event(4, title="revised", start_date="3/10/2026"),
    ]
    groups = collect_sorted_rows(resubmission_groups(events(spark, *records)))
    assert [
        (request_id[-1], first_request_id[-1], size)
        for request_id, first_request_id, size in groups
    ] == [
        ("1", "1", 3),
        ("2", "1", 3),
        ("3", "1", 3),
        ("4", "4", 1),
    ]
