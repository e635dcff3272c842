"""Exact text deduplication by exchanging compressed fingerprints (Sanders, Schlag and Mueller, 2013).

1. Each partition sorts short fingerprints of its texts and sends each distinct one, Golomb-coded, to the owner of its
   range. A partition sends a fingerprint only once, regardless of how many duplicates it holds.
2. The owner replies to each message with a bitmap of the fingerprints that it also received from another sender.
3. Those documents, plus any that share a fingerprint within a partition, are the duplicate candidates. Only their
   texts are shuffled. They are compared byte by byte, so hash collisions cannot affect the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm import golomb
from civiclake.llm.batches import (
    sizes_to_offsets,
    find_sorted,
    flatten_bytes,
    rebatch_by_bytes,
    to_list_array,
    run_start_mask,
)
from civiclake.llm.corpus import (
    broadcast_if_small,
    drop_null_ids,
    select_texts,
    text_or_empty,
)
from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize

_SENDER_BYTES = 48 << 20
_FINGERPRINTS_PER_BUCKET = 2_000_000
_SENDER_SCHEMA = "sender bigint, doc_ids array<bigint>, is_new binary, messages array<struct<owner: bigint, code: binary>>"


def find_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Find exact duplicates. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Texts are compared byte by byte, with null treated as empty. Each duplicate group keeps its largest ``doc_id``.
    About one in ``2 ** spare_bits`` unique texts is a false positive and is shuffled unnecessarily. Rows with the same
    id and text all count toward the group size and get the same result. See `corpus` for other edge cases.
    """
    digests = _compute_digests(docs)
    candidate_ids = _find_duplicate_candidates(digests, spare_bits)
    candidate_texts = materialize(
        select_texts(docs).join(candidate_ids, "doc_id", "left_semi")
    )
    groups = candidate_texts.groupBy("text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Materializing the groups gives them their own shuffle before the join, so Spark can split those skewed by size.
    verified = join_lookup(candidate_texts, materialize(groups), ["text"])
    verified = verified.select("doc_id", "keep_id", "group_size", F.sha2("text", 256))
    non_candidates = digests.join(candidate_ids, "doc_id", "left_anti")
    unique_docs = non_candidates.select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1), F.lower(F.hex("digest"))
    )
    results = verified.union(unique_docs).toDF(
        "doc_id", "keep_id", "group_size", "text_sha256"
    )
    is_kept = F.col("doc_id") == F.col("keep_id")
    return results.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return the rows that `find_duplicates` keeps, with all their columns. Identical rows are reduced to one."""
    candidate_ids = _find_duplicate_candidates(_compute_digests(docs), spare_bits)
    rows = drop_null_ids(docs).select("doc_id", F.struct("*").alias("row"))
    candidates = rows.join(candidate_ids, "doc_id", "left_semi").withColumn(
        "text", F.col("row.text")
    )
    deduplicated = candidates.groupBy(text_or_empty()).agg(
        F.max_by("row", "doc_id").alias("row")
    )
    return (
        rows.join(candidate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        select_texts(docs).select(
            "doc_id", F.unhex(F.sha2("text", 256)).alias("digest")
        )
    )


def _find_duplicate_candidates(digests: DataFrame, spare_bits: int) -> DataFrame:
    """Return the ``doc_id`` of every document whose fingerprint is not unique."""
    n_docs = digests.count()
    bits = max(1, min(n_docs.bit_length() + spare_bits, 62))
    n_owners = max(
        digests.sparkSession.sparkContext.defaultParallelism,
        n_docs // _FINGERPRINTS_PER_BUCKET,
    )
    # Materialize the messages so that the reply bitmaps still line up with them if an executor is lost in between.
    senders = materialize(
        digests.mapInArrow(
            partial(_encode_fingerprints, bits, (1 << bits) // n_owners + 1),
            _SENDER_SCHEMA,
        )
    )
    messages = senders.select("sender", F.inline("messages"))
    replies = messages.groupBy("owner").applyInArrow(
        _flag_repeated_fingerprints, "sender bigint, owner bigint, bitmap binary"
    )
    sorted_bitmaps = F.array_sort(F.collect_list(F.struct("owner", "bitmap")))["bitmap"]
    with_bitmaps = senders.drop("messages").join(
        replies.groupBy("sender").agg(sorted_bitmaps.alias("bitmaps")), "sender"
    )
    return broadcast_if_small(
        materialize(with_bitmaps.mapInArrow(_decode_candidate_ids, "doc_id bigint"))
    )


def _encode_fingerprints(
    bits: int, range_per_owner: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk_index, chunk in enumerate(
        rebatch_by_bytes(batches, "digest", _SENDER_BYTES)
    ):
        digest_prefixes = (
            flatten_bytes(chunk["digest"])[0].view(">u8").reshape(len(chunk), -1)[:, 0]
        )
        fingerprints = (digest_prefixes >> (64 - bits)).astype(np.int64)
        order = np.argsort(fingerprints)
        is_new = run_start_mask(fingerprints[order])
        distinct = fingerprints[order][is_new]
        buckets = np.split(
            distinct, np.flatnonzero(run_start_mask(distinct // range_per_owner))[1:]
        )
        messages = {
            "owner": [bucket[0] // range_per_owner for bucket in buckets],
            "code": list(map(golomb.encode, buckets)),
        }
        yield pa.record_batch(
            {
                "sender": [TaskContext.get().partitionId() << 32 | chunk_index],
                "doc_ids": to_list_array(
                    chunk["doc_id"].take(order), sizes_to_offsets([len(chunk)])
                ),
                "is_new": [_pack_bitmap(is_new)],
                "messages": to_list_array(messages, sizes_to_offsets([len(buckets)])),
            }
        )


def _flag_repeated_fingerprints(messages: pa.Table) -> pa.Table:
    decoded = [golomb.decode(encoded) for encoded in messages["code"].to_pylist()]
    merged = np.sort(np.concatenate(decoded))
    duplicates = merged[~run_start_mask(merged)]
    bitmaps = [
        _pack_bitmap(find_sorted(duplicates, fingerprints)[0])
        for fingerprints in decoded
    ]
    return pa.table(
        {"sender": messages["sender"], "owner": messages["owner"], "bitmap": bitmaps}
    )


def _decode_candidate_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, is_new, bitmaps in zip(
            batch["doc_ids"], batch["is_new"], batch["bitmaps"]
        ):
            fingerprint_indices = np.cumsum(_unpack_bitmap(is_new.as_py())) - 1
            has_remote_match = np.concatenate(
                [_unpack_bitmap(bitmap) for bitmap in bitmaps.as_py()]
            )
            is_candidate = has_remote_match | (np.bincount(fingerprint_indices) > 1)
            yield pa.record_batch(
                {"doc_id": doc_ids.values.filter(is_candidate[fingerprint_indices])}
            )


def _pack_bitmap(flags: np.ndarray) -> bytes:
    """Pack one bit per flag, followed by a set sentinel bit that marks the end."""
    return np.packbits(np.append(flags, True)).tobytes()


def _unpack_bitmap(bitmap: bytes) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
    return bits[: np.flatnonzero(bits)[-1]]
