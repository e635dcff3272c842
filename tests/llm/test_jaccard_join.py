"""Test the Jaccard similarity join and its two pruning strategies against an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import jaccard_join, queries, set_relations
from civiclake.llm.batches import sizes_to_offsets
from civiclake.llm.jaccard_join import SimilarityConfig
from tests.llm.support import documents, edge_case_rows, generate_prose, readable_rows
from tests.support import collect_sorted_rows

SMALL_SIMILARITY = SimilarityConfig(count_cells=1 << 16)
TOKEN_SETS = st.lists(st.sets(st.integers(0, 24), min_size=1), min_size=1, max_size=12)
SETS_WITH_COMMON_SUFFIX = st.lists(
    st.integers(0, 60).map(lambda start: set(range(start, 120))), min_size=2, max_size=4
)


def shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def corpus():
    """Return rows with near-duplicates above, below and at the threshold, a transitive chain and shared boilerplate."""
    rng = random.Random(4)
    base_text = generate_prose(rng, 120)
    boilerplate = generate_prose(rng, 70)
    chain_words = generate_prose(rng, 400).split()
    unique_words = [f"w{i}" for i in range(104)]
    texts = [apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_prose(rng, rng.randrange(40))} {boilerplate}" for _ in range(60)
    ]
    texts += [
        apply_random_edits(rng, text, rng.randrange(4))
        for text in [generate_prose(rng, 80) for _ in range(25)]
        for _ in range(3)
    ]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:79]),
        " ".join(unique_words[26:]),
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
    ]
    return [
        *edge_case_rows(),
        *enumerate(rng.sample(texts, len(texts))),
        (0, "a b c"),
        *((n, "") for n in range(9)),
    ]


@pytest.fixture(scope="module")
def truth():
    """Return each row's ID and shingle count, and the ID pairs that meet the similarity threshold."""
    sets = [(doc_id, shingles(text)) for doc_id, text in readable_rows(corpus())]
    candidates = (
        (a, b)
        for a, b in combinations(sets, 2)
        if a[1] and len(a[1]) < 2 * len(b[1]) < 4 * len(a[1])
    )
    links = [
        (a_id, b_id)
        for (a_id, a), (b_id, b) in candidates
        if 100 * len(a & b) >= 75 * len(a | b)
    ]
    return [(doc_id, len(shingle_set)) for doc_id, shingle_set in sets], links


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_BLOCK", 16)
    monkeypatch.setattr(jaccard_join, "_TOKENS_PER_BLOCK", 400)
    monkeypatch.setattr(jaccard_join, "_ENTRIES_PER_OWNER", 500)


@settings(deadline=None)
@given(TOKEN_SETS | SETS_WITH_COMMON_SUFFIX, st.sampled_from([50, 75, 100]))
def test_candidate_pairs_match_size_filter_and_include_all_similar_pairs(
    sets, threshold_pct
):
    prefixes = [
        sorted(tokens)[: set_relations.prefix_length(len(tokens), threshold_pct)]
        for tokens in sets
    ]
    sizes = list(map(len, sets))
    offsets = sizes_to_offsets(list(map(len, prefixes)))
    entries = set_relations.build_index_entries(
        np.concatenate(prefixes), offsets, np.arange(len(sets)), sizes, threshold_pct
    )
    pair_counts = Counter(
        frozenset(pair)
        for a, b, _ in set_relations.candidate_pairs(entries)
        for pair in zip(a, b)
    )
    assert pair_counts == Counter(
        frozenset((a["unit"], b["unit"]))
        for a, b in combinations(entries, 2)
        if a["token"] == b["token"]
        and a["size"] <= b["reach"]
        and b["size"] <= a["reach"]
    )
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if 100 * len(a & b) >= threshold_pct * len(a | b):
            assert pair_counts[frozenset((i, j))] >= set_relations.min_prefix_matches(
                min(len(a), len(b)), threshold_pct
            )


@settings(deadline=None)
@given(TOKEN_SETS, TOKEN_SETS)
def test_pivot_based_overlaps_match_intersection_sizes(left, right):
    def delta_encode(sets):
        deltas = [sorted(tokens ^ sets[0]) for tokens in sets]
        columns = (
            sorted(sets[0]),
            range(len(sets)),
            map(len, sets),
            sum(deltas, []),
            map(len, deltas),
        )
        return set_relations.Relatives(
            *(np.fromiter(column, np.int64) for column in columns)
        )

    assert delta_encode(left).overlaps(delta_encode(right)).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


@pytest.mark.parametrize("cells", [1 << 16, 1], ids=["rare first", "no order"])
def test_groups_match_connected_components(spark, truth, tiny_blocks, cells):
    sizes, links = truth
    components = {doc_id: {doc_id} for doc_id, _ in sizes}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    groups_df = jaccard_join.find_groups(
        documents(spark, corpus()), SimilarityConfig(count_cells=cells)
    )
    assert collect_sorted_rows(groups_df) == sorted(
        (doc_id, size, min(components[doc_id])) for doc_id, size in sizes
    )


def test_link_counts_match_brute_force(spark, truth, tiny_blocks):
    sizes, links = truth
    expected_counts = Counter(doc_id for link in links for doc_id in link)
    counts_df = jaccard_join.count_links(documents(spark, corpus()), SMALL_SIMILARITY)
    assert collect_sorted_rows(counts_df) == sorted(
        (doc_id, size, expected_counts[doc_id]) for doc_id, size in sizes
    )


def test_skips_comparisons_within_large_near_duplicate_group(spark, tiny_blocks):
    rng = random.Random(5)
    base_text = generate_prose(rng, 300)
    join = jaccard_join._SimilarityJoin(
        documents(
            spark, [(n, apply_random_edits(rng, base_text, n % 3)) for n in range(900)]
        ),
        SMALL_SIMILARITY,
    )
    assert join.block_pairs(skip_connected=True).isEmpty()


@pytest.mark.parametrize("percent", [0, 50, 75, 100])
def test_sets_close_to_same_pivot_are_pairwise_similar(percent):
    pivot = set(range(8))
    sets = [
        set(tokens) for size in range(11) for tokens in combinations(range(10), size)
    ]
    neighbors = [
        tokens
        for tokens in sets
        if set_relations.is_close(len(tokens & pivot), len(pivot), len(tokens), percent)
    ]
    assert pivot in neighbors
    assert all(
        set_relations.are_linked(len(a & b), len(a), len(b), percent)
        for a, b in combinations(neighbors, 2)
    )


def test_report_includes_component_id_and_link_count_per_document(
    spark, tiny_blocks, tmp_path
):
    text = generate_prose(random.Random(8), 300)
    words = [f"w{i}" for i in range(124)]
    rows = [(n, text + f" reply{n}" * (n % 2)) for n in range(100)]
    rows += [(100 + n, " ".join(words[10 * n : 10 * n + 104])) for n in range(3)]
    documents(spark, [*rows, (103, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted_rows(
        queries.near_copy_groups(spark, str(tmp_path)),
        "doc_id",
        "component_id",
        "n_links",
    )
    assert actual == [
        *((n, 0, 99) for n in range(100)),
        (100, 100, 1),
        (101, 100, 2),
        (102, 100, 1),
        (103, 103, 0),
    ]


def test_drop_near_duplicates_keeps_min_id_and_preserves_schema(spark):
    text = generate_prose(random.Random(6), 200)
    docs_df = documents(
        spark, [(3, text), (2, f"{text} more"), (7, None), (8, ""), (None, text)]
    )
    docs_df = docs_df.select(*reversed(docs_df.columns))
    deduped_df = jaccard_join.drop_near_duplicates(docs_df, SMALL_SIMILARITY)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id") == [(2,), (7,), (8,)]


def test_empty_input_produces_no_groups(spark):
    assert jaccard_join.find_groups(documents(spark, []), SMALL_SIMILARITY).isEmpty()
