"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering based on it.

1. Shingles are sorted rarest first, which keeps boilerplate out of the prefixes used for prefix filtering.
2. Sets with similar prefixes are clustered around a representative set, the pivot, and delta-encoded against it in
   small blocks. This spreads a cluster of any size across many tasks.
3. The inverted index stores units: an unclustered set (a singleton), a block, or all sets linked to one pivot. The
   latter are already known to be connected, so a large group of duplicates takes one entry per posting list and is
   never compared with itself. When counting links, such a unit holds only the sets close enough to the pivot to be
   guaranteed to form a clique.
4. Unit pairs that pass block skipping in enough posting lists are verified, deriving each set's results from its
   pivot's.

Pivot assignment affects performance only, not results. Shingles are compared by 59-bit hashes; everything else is exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm import set_relations
from civiclake.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    rebatch_by_bytes,
    run_start_mask,
)
from civiclake.llm.corpus import broadcast_if_small, drop_null_ids, select_texts
from civiclake.llm.set_relations import (
    INDEX_ENTRY_DTYPE,
    Relatives,
    build_index_entries,
    min_prefix_matches,
    prefix_length,
)
from civiclake.llm.shingles import HASH_BITS, ShingleOrder
from civiclake.operators.components import connected_components
from civiclake.operators.skew import join_lookup, hash_bucket
from civiclake.runtime import materialize

_NUM_ANCHORS = 4
_SETS_PER_BLOCK = 256
_TOKENS_PER_BLOCK = 1 << 18
_ENTRIES_PER_OWNER = 400_000
_SHUFFLE_CHUNK_BYTES = 4 << 20

_PREFIX_SCHEMA = "doc_id bigint, n_shingles bigint, prefix binary, rarer bigint, anchors array<bigint>"
_BLOCK_SCHEMA = "pivot_id bigint, linked boolean, doc_ids array<bigint>, sets array<binary>, entries binary"
_CANDIDATE_PAIR_SCHEMA = "a bigint, b bigint, lists bigint, needed bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked when the Jaccard similarity of their `width`-word shingles is at least `percent`%.

    `count_cells` is the size of the frequency table used to separate common shingles from rare ones. More cells detect
    rarer boilerplate in a larger corpus, at a cost of four bytes per cell per task.
    """

    width: int = 5
    percent: int = 75
    count_cells: int = 1 << 22


def find_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width yields one
    shingle. A text with no words yields none and is never linked, even to other empty texts. Rows that share an id
    belong to one group, whichever of their texts is linked. See `corpus` for other edge cases.
    """
    join = _SimilarityJoin(docs, config)
    return join.grouped_rows(join.block_pairs(skip_connected=True))


def find_groups_and_links(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the columns of `find_groups` plus ``n_links`` from `count_links`, using a single similarity join."""
    join = _SimilarityJoin(docs, config, cliques=True)
    pairs = join.block_pairs(skip_connected=True)
    return join.with_link_counts(join.grouped_rows(pairs), pairs)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each `find_groups` group, preserving all columns."""
    join = _SimilarityJoin(docs, config)
    duplicates = join.groups(join.block_pairs(skip_connected=True)).filter(
        F.col("doc_id") != F.col("component_id")
    )
    deduped = drop_null_ids(docs).join(
        broadcast_if_small(materialize(duplicates.select("doc_id"))),
        "doc_id",
        "left_anti",
    )
    return deduped.select(docs["*"])


def count_links(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``n_links``, the number of other rows it is linked to.

    Rows that share an id get the sum of their link counts. Near-duplicates close to their pivot are counted without
    pairwise comparison. The remaining cluster members are compared with the whole cluster, so the cost grows with
    their number times the cluster size.
    """
    join = _SimilarityJoin(docs, config, cliques=True)
    return join.with_link_counts(
        join.heads.select("doc_id", "n_shingles"), join.block_pairs(skip_connected=True)
    )


class _SimilarityJoin:
    """Shared intermediate results of the similarity self-join.

    Sets in a cluster's ``linked`` blocks are linked to its pivot and, if `cliques` is set, also to each other.
    """

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig, cliques: bool = False
    ):
        self._texts = select_texts(docs)
        self._percent = config.percent
        self._cliques = cliques
        self._order = ShingleOrder.learn(self._texts, config.width, config.count_cells)
        self.heads = materialize(
            self._texts.mapInArrow(
                partial(_compute_prefixes, self._order, self._percent), _PREFIX_SCHEMA
            )
        )
        members = materialize(_assign_pivots(self.heads))
        if cliques:
            members = members.union(
                materialize(_cluster_repeated_ids(self.heads, members))
            )
        self._loners = self.heads.join(
            broadcast_if_small(members.select("doc_id")), "doc_id", "left_anti"
        )
        self._blocks = materialize(self._family_blocks(members))

    def grouped_rows(self, pairs: DataFrame) -> DataFrame:
        grouped = self.heads.join(self.groups(pairs), "doc_id", "left")
        return grouped.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )

    def with_link_counts(self, rows: DataFrame, pairs: DataFrame) -> DataFrame:
        """Add ``n_links``: the number of other sets in a document's clique plus its verified links in the block `pairs`."""
        cliques = self._blocks.filter("linked").select("pivot_id", "doc_ids")
        degrees = materialize(
            cliques.groupBy("pivot_id").agg(
                (F.sum(F.size("doc_ids")) - 1).alias("n_links")
            )
        )
        clique_counts = join_lookup(cliques, degrees, ["pivot_id"]).select(
            F.explode("doc_ids").alias("doc_id"), "n_links"
        )
        verified_counts = pairs.mapInArrow(
            partial(_count_block_links, self._percent), "doc_id bigint, n_links bigint"
        )
        totals = (
            clique_counts.union(verified_counts)
            .groupBy("doc_id")
            .agg(F.sum("n_links").alias("n_links"))
        )
        return rows.join(totals, "doc_id", "left").withColumn(
            "n_links", F.coalesce("n_links", F.lit(0))
        )

    def groups(self, pairs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``component_id`` for the documents that have links."""
        pivot_edges = self._blocks.filter("linked").select(
            F.col("pivot_id").alias("a"), F.explode("doc_ids").alias("b")
        )
        verified_edges = pairs.mapInArrow(
            partial(_spanning_edges, self._percent), "a bigint, b bigint"
        )
        labels = materialize(connected_components(pivot_edges.union(verified_edges)))
        min_ids = materialize(
            labels.groupBy("component").agg(F.min("node").alias("component_id"))
        )
        return join_lookup(labels, min_ids, ["component"]).select(
            F.col("node").alias("doc_id"), "component_id"
        )

    def block_pairs(self, skip_connected: bool) -> DataFrame:
        """Return candidate block pairs as ``a_sets`` and ``b_sets``; ``same`` flags a block paired with itself."""
        is_connected = F.col("linked") & F.lit(skip_connected)
        blocks = self._blocks.withColumn(
            "unit", F.when(is_connected, F.col("pivot_id")).otherwise(F.col("block_id"))
        )
        candidates = materialize(self._candidates(blocks))
        candidate_units = broadcast_if_small(
            candidates.select(F.explode(F.array("a", "b")).alias("unit"))
        )

        singleton_ids = self._loners.select("doc_id").join(
            candidate_units, F.col("doc_id") == F.col("unit"), "left_semi"
        )
        singleton_texts = self._texts.join(
            broadcast_if_small(materialize(singleton_ids)), "doc_id", "left_semi"
        )
        singletons = singleton_texts.mapInArrow(
            partial(_build_singleton_blocks, self._order),
            "unit bigint, sets array<binary>",
        )
        sets = materialize(
            blocks.join(candidate_units, "unit", "left_semi")
            .select("unit", "sets")
            .union(singletons)
        )

        pairs = candidates.join(sets.toDF("a", "a_sets"), "a").join(
            sets.toDF("b", "b_sets"), "b"
        )
        self_pairs = blocks.filter(~is_connected & (F.size("doc_ids") > 1)).select(
            "sets", "sets", F.lit(True)
        )
        return pairs.select("a_sets", "b_sets", F.lit(False).alias("same")).union(
            self_pairs
        )

    def _family_blocks(self, members: DataFrame) -> DataFrame:
        pivots = members.select(
            F.col("pivot_id").alias("doc_id"), "pivot_id", "part"
        ).distinct()
        assignments = members.withColumn("is_pivot", F.lit(False)).unionByName(
            pivots.withColumn("is_pivot", F.lit(True))
        )
        partitioned = self._texts.join(
            broadcast_if_small(materialize(assignments)), "doc_id"
        ).repartition("pivot_id", "part")
        # If several texts share the pivot's id, every part of the cluster must pick the same one.
        tiebreaker = F.when(F.col("is_pivot"), F.xxhash64("text"))
        pivot_first = partitioned.sortWithinPartitions(
            "pivot_id", "part", F.desc("is_pivot"), tiebreaker
        )
        blocks = pivot_first.mapInArrow(
            partial(_blocks, self._order, self._percent, self._cliques), _BLOCK_SCHEMA
        )
        return blocks.withColumn(
            "block_id", F.xxhash64(F.lit("block"), F.monotonically_increasing_id())
        )

    def _candidates(self, blocks: DataFrame) -> DataFrame:
        """Shard the index entries by token (``owner``) and probe each shard's posting lists for candidate pairs."""
        estimated_entries = (
            (self.heads.agg(F.sum("n_shingles")).first()[0] or 0)
            * (100 - self._percent)
            // 100
        )
        owners = (estimated_entries + self.heads.count()) // _ENTRIES_PER_OWNER + 1
        message_schema = "owner bigint, entries binary"
        singletons = self._loners.select("doc_id", "n_shingles", "prefix")
        messages = singletons.mapInArrow(
            partial(_partition_prefixes, self._percent, owners), message_schema
        ).union(
            blocks.select("unit", "entries").mapInArrow(
                partial(_partition_entries, owners), message_schema
            )
        )
        by_owner = messages.repartition("owner").sortWithinPartitions("owner")
        match_counts = by_owner.mapInArrow(
            partial(_probe_inverted_index, self._percent), _CANDIDATE_PAIR_SCHEMA
        )
        flagged_pairs = match_counts.groupBy("a", "b").agg(
            (F.sum("lists") >= F.min("needed")).alias("enough")
        )
        return flagged_pairs.filter("enough").drop("enough")


def _compute_prefixes(
    order: ShingleOrder, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each set's prefix and its anchors: the first tokens that are as frequent as the last prefix token.

    Tokens introduced by edits are ``rarer`` than the rest of a near-duplicate, so copies of a text share their anchors.
    """
    for chunk in rebatch_by_bytes(batches):
        sets = order.sets(chunk["text"])
        prefixes = [tokens[: prefix_length(len(tokens), percent)] for tokens in sets]
        rarer_counts = [
            (
                int(np.searchsorted(prefix, prefix[-1] >> HASH_BITS << HASH_BITS))
                if len(prefix)
                else 0
            )
            for prefix in prefixes
        ]
        anchors = [
            tokens[start : start + _NUM_ANCHORS]
            for tokens, start in zip(sets, rarer_counts)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": list(map(len, sets)),
                "prefix": [prefix.tobytes() for prefix in prefixes],
                "rarer": rarer_counts,
                "anchors": pa.array(anchors, pa.list_(pa.int64())),
            }
        )


def _assign_pivots(prefixes: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``pivot_id`` and ``part`` for the documents that share an anchor.

    Each document is assigned to the pivot of its most frequent anchor. An anchor's pivot is the least edited document
    (lowest ``rarer``) in its most common size class.
    """
    size_class = F.floor(F.log2("n_shingles") * 4).alias("size_class")
    doc_anchors = prefixes.select(
        "doc_id", "rarer", size_class, F.explode("anchors").alias("anchor")
    )
    by_size = doc_anchors.groupBy("anchor", "size_class").agg(
        F.count("*").alias("sets"),
        F.min(F.struct("rarer", "doc_id"))["doc_id"].alias("pivot_id"),
    )
    clusters = by_size.groupBy("anchor").agg(
        F.sum("sets").alias("sets"),
        F.max_by("pivot_id", F.struct("sets", "size_class")).alias("pivot_id"),
    )
    candidate_pivots = join_lookup(
        doc_anchors, materialize(clusters.filter(F.col("sets") > 1)), ["anchor"]
    )
    assignments = candidate_pivots.groupBy("doc_id").agg(
        F.max(F.struct("sets", "pivot_id")).alias("family")
    )
    part = hash_bucket(F.ceil(F.col("family.sets") / _SETS_PER_BLOCK), "doc_id")
    return assignments.select("doc_id", "family.pivot_id", part.alias("part"))


def _cluster_repeated_ids(prefixes: DataFrame, members: DataFrame) -> DataFrame:
    """Create a cluster for each unclustered id that has multiple rows.

    Otherwise those rows would form one singleton unit and never be compared with each other.
    """
    repeated_ids = (
        prefixes.filter(F.col("n_shingles") > 0)
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
    )
    return repeated_ids.join(members, "doc_id", "left_anti").select(
        "doc_id", F.col("doc_id").alias("pivot_id"), F.lit(0)
    )


def _blocks(
    order: ShingleOrder, percent: int, cliques: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(chunk.drop_columns("text").to_pylist(), order.sets(chunk["text"]))
        for chunk in rebatch_by_bytes(batches)
    )
    buffer, buffer_bytes = [], 0
    for (pivot_id, _), part_rows in groupby(
        rows, lambda row: (row[0]["pivot_id"], row[0]["part"])
    ):
        _, pivot = next(part_rows)
        members = (
            (row["doc_id"], tokens) for row, tokens in part_rows if not row["is_pivot"]
        )
        for block in _build_pivot_blocks(pivot, members, percent, cliques):
            buffer.append({"pivot_id": pivot_id, **block})
            buffer_bytes += sum(map(len, block["sets"])) + len(block["entries"])
            if buffer_bytes >= _SHUFFLE_CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _build_pivot_blocks(
    pivot: np.ndarray,
    members: Iterable[tuple[int, np.ndarray]],
    percent: int,
    cliques: bool,
) -> Iterator[dict]:
    """Yield size-bounded blocks, keeping sets that are linked to the pivot separate from those that are not.

    An unlinked set that is smaller than its delta from the pivot gains nothing from delta encoding, so it gets its own
    block. With `cliques`, only sets close to the pivot count as linked to it.
    """
    is_linked_to_pivot = set_relations.is_close if cliques else set_relations.are_linked
    buffers = {True: [], False: []}
    token_counts = {True: 0, False: 0}
    for doc_id, tokens in members:
        delta = np.setxor1d(pivot, tokens, assume_unique=True)
        overlap = (len(pivot) + len(tokens) - len(delta)) // 2
        linked = is_linked_to_pivot(overlap, len(pivot), len(tokens), percent)
        prefix = tokens[: prefix_length(len(tokens), percent)]
        if len(delta) > len(tokens) and not linked:
            yield _build_block(
                tokens, False, [(doc_id, len(tokens), tokens[:0], prefix)], percent
            )
            continue
        buffers[linked].append((doc_id, len(tokens), delta, prefix))
        token_counts[linked] += len(delta) + len(prefix)
        if (
            token_counts[linked] >= _TOKENS_PER_BLOCK
            or len(buffers[linked]) >= 2 * _SETS_PER_BLOCK
        ):
            yield _build_block(pivot, linked, buffers[linked], percent)
            buffers[linked], token_counts[linked] = [], 0
    yield from (
        _build_block(pivot, linked, remaining, percent)
        for linked, remaining in buffers.items()
        if remaining
    )


def _build_block(
    pivot: np.ndarray, linked: bool, members: list[tuple], percent: int
) -> dict:
    doc_ids, sizes, deltas, prefixes = zip(*members)
    delta_sizes = np.array(list(map(len, deltas)))
    prefix_offsets = sizes_to_offsets(list(map(len, prefixes)))
    sets = Relatives(
        pivot, np.array(doc_ids), np.array(sizes), np.concatenate(deltas), delta_sizes
    )
    entries = build_index_entries(
        np.concatenate(prefixes), prefix_offsets, np.zeros_like(sizes), sizes, percent
    )
    entries = set_relations.merge_entries(entries)
    return {
        "linked": linked,
        "doc_ids": list(doc_ids),
        "sets": _serialize_sets(sets),
        "entries": entries.tobytes(),
    }


def _build_singleton_blocks(
    order: ShingleOrder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches):
        sets = [
            _serialize_sets(
                Relatives(
                    tokens,
                    np.array([doc_id]),
                    np.array([len(tokens)]),
                    tokens[:0],
                    np.array([0]),
                )
            )
            for doc_id, tokens in zip(
                chunk["doc_id"].to_pylist(), order.sets(chunk["text"])
            )
        ]
        yield pa.record_batch({"unit": chunk["doc_id"], "sets": sets})


def _serialize_sets(sets: Relatives) -> list[bytes]:
    return [
        getattr(sets, field.name).astype("<i8").tobytes() for field in fields(Relatives)
    ]


def _deserialize_sets(packed: pa.ListScalar) -> Relatives:
    return Relatives(*(np.frombuffer(values, "<i8") for values in packed.as_py()))


def _partition_prefixes(
    percent: int, owners: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches, "prefix", _SHUFFLE_CHUNK_BYTES):
        data, offsets = flatten_bytes(chunk["prefix"])
        unit_ids = chunk["doc_id"].to_numpy()
        sizes = chunk["n_shingles"].to_numpy()
        yield from _encode_entries(
            build_index_entries(
                data.view("<i8"), offsets // 8, unit_ids, sizes, percent
            ),
            owners,
        )


def _partition_entries(
    owners: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches, "entries", _SHUFFLE_CHUNK_BYTES):
        data, offsets = flatten_bytes(chunk["entries"])
        entries = data.view(INDEX_ENTRY_DTYPE).copy()
        entries["unit"] = np.repeat(
            chunk["unit"].to_numpy(), np.diff(offsets) // INDEX_ENTRY_DTYPE.itemsize
        )
        yield from _encode_entries(set_relations.merge_entries(entries), owners)


def _encode_entries(entries: np.ndarray, owners: int) -> Iterator[pa.RecordBatch]:
    """Encode entries as one row per shard, transposing the bytes so high-order zeros compress well in the shuffle."""
    if len(entries):
        shard_ids = entries["token"] % owners
        sort_idx = np.argsort(
            shard_ids.astype(np.min_scalar_type(owners)), kind="stable"
        )
        starts = np.flatnonzero(run_start_mask(shard_ids.take(sort_idx)))
        shards = np.split(
            entries.view(np.uint8).reshape(len(entries), -1).take(sort_idx, axis=0),
            starts[1:],
        )
        yield pa.record_batch(
            {
                "owner": shard_ids[sort_idx[starts]],
                "entries": [shard.T.tobytes() for shard in shards],
            }
        )


def _probe_inverted_index(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    messages = chain.from_iterable(
        zip(batch["owner"].to_pylist(), batch["entries"]) for batch in batches
    )
    for _, shard in groupby(messages, lambda message: message[0]):
        for a, b, size in set_relations.candidate_pairs(
            _decode_entries(entries.as_py() for _, entries in shard)
        ):
            pairs = pa.table(
                {
                    "a": np.minimum(a, b),
                    "b": np.maximum(a, b),
                    "needed": min_prefix_matches(size, percent),
                }
            )
            match_counts = pairs.group_by(["a", "b"], use_threads=False).aggregate(
                [("needed", "count"), ("needed", "min")]
            )
            yield from match_counts.rename_columns(
                ["a", "b", "lists", "needed"]
            ).to_batches()


def _decode_entries(messages: Iterable[bytes]) -> np.ndarray:
    """Decode one shard's index entries.

    Every task that holds part of a large cluster sends the same entries, so they are merged whenever the buffer fills.
    """
    buffer = []
    remaining_capacity = 2 * _ENTRIES_PER_OWNER
    for message in messages:
        buffer.append(
            np.frombuffer(message, np.uint8)
            .reshape(INDEX_ENTRY_DTYPE.itemsize, -1)
            .T.flatten()
            .view(INDEX_ENTRY_DTYPE)
        )
        remaining_capacity -= len(buffer[-1])
        if remaining_capacity < 0:
            buffer = [set_relations.merge_entries(np.concatenate(buffer))]
            remaining_capacity = max(len(buffer[0]), _ENTRIES_PER_OWNER)
    return np.concatenate(buffer)


def _verify_candidates(
    percent: int, pairs: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
    """Yield both blocks' doc ids, the link matrix and a self-pair flag for each block pair that has links."""
    for a_sets, b_sets, is_self_pair in zip(
        pairs["a_sets"], pairs["b_sets"], pairs["same"].to_pylist()
    ):
        a = _deserialize_sets(a_sets)
        b = _deserialize_sets(b_sets)
        if (links := a.links(b, percent)).any():
            yield a.doc_ids, b.doc_ids, links, is_self_pair


def _spanning_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce each block pair's links to at most one edge per document, preserving connectivity."""
    for batch in batches:
        nodes, roots = [], []
        for a_ids, b_ids, links, _ in _verify_candidates(percent, batch):
            a, b = np.nonzero(links)
            a_root = np.arange(len(a_ids))
            b_root = np.full(len(b_ids), len(a_ids))
            while (a_root[a] != b_root[b]).any():
                np.minimum.at(b_root, b, a_root[a])
                np.minimum.at(a_root, a, b_root[b])
            has_link = b_root < len(a_ids)
            nodes += [a_ids, b_ids[has_link]]
            roots += [a_ids[a_root], a_ids[b_root[has_link]]]
        if nodes:
            yield pa.record_batch(
                {"a": np.concatenate(nodes), "b": np.concatenate(roots)}
            )


def _count_block_links(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, counts = [], []
        for a_ids, b_ids, links, is_self_pair in _verify_candidates(percent, batch):
            doc_ids += [a_ids] if is_self_pair else [a_ids, b_ids]
            counts += (
                [links.sum(axis=1) - links.diagonal()]
                if is_self_pair
                else [links.sum(axis=1), links.sum(axis=0)]
            )
        if doc_ids:
            yield pa.record_batch(
                {"doc_id": np.concatenate(doc_ids), "n_links": np.concatenate(counts)}
            )
