"""Skew-tolerant joins and ordered scans that stay parallel when one key holds a large share of the rows."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.runtime import create_small_df

# Row count above which a key is considered hot.
HOT_KEY_ROWS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Keys are salted until no bucket is larger than the average rows per task divided by this factor.
_SALTS_PER_TASK = 16

_VALUES_IN_A_FILTER = 10_000

# Bloom filters are capped at 32 MB. The false positive rate is about 1% up to 16 million keys and rises beyond that.
_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 1 << 22


def hash_bucket(num_buckets: Column | int, *key: str) -> Column:
    """Return a zero-based bucket number from the hash of `key`."""
    return F.pmod(F.hash(*key), F.lit(num_buckets))


def explode_buckets(num_buckets: Column | int) -> Column:
    """Replicate each row once per bucket, yielding the bucket number."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets) - 1))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` with a lookup table that has few rows per key, salting hot keys to spread them across tasks.

    A lookup known to be under Spark's broadcast threshold is broadcast. Otherwise hot keys are detected by sampling
    `facts`, or `keys_from` if that has the same keys and is cheaper to scan. Each hot key is salted in proportion
    to its row count, and only lookup rows for hot keys are replicated. Sampling affects load balancing, never the
    result. `how` is "inner" or any "left" join.
    """
    if _is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), list(key), how)
    # Cast the join keys so equal values hash the same on both sides, even if one is int and the other bigint.
    key_hash = F.xxhash64(
        *[
            F.col(field.name).try_cast(field.dataType)
            for field in facts.select(*key).schema
        ]
    )
    salt_counts = _salts_of_hot_keys(
        (facts if keys_from is None else keys_from).select(key_hash.alias("hash"))
    )
    if not salt_counts:
        return facts.join(lookup, list(key), how)
    hot_keys = F.broadcast(
        create_small_df(facts.sparkSession, salt_counts, "_hot_hash bigint, _salts int")
    )
    facts, lookup = (
        side.join(hot_keys, key_hash == F.col("_hot_hash"), "left")
        for side in (facts, lookup)
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    # The partition id spreads identical rows across salts and, unlike a row counter, is stable across task retries.
    salted = facts.withColumn(
        "_salt",
        (hash_bucket(salt_count, *facts.columns) + F.spark_partition_id()) % salt_count,
    )
    replicated = lookup.withColumn("_salt", explode_buckets(salt_count))
    return salted.join(replicated, [*key, "_salt"], how).drop(
        "_salt", "_salts", "_hot_hash"
    )


def lookup_join(
    keys_df: DataFrame, table_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join `keys_df` with a large table whose files are sorted by the integer column ``key[0]``.

    If `keys_df` has few distinct values in that column, they are pushed down as a scan filter to enable page skipping.
    """
    values = keys_df.select(key[0]).distinct().take(_VALUES_IN_A_FILTER + 1)
    if len(values) > _VALUES_IN_A_FILTER:
        return join_lookup(keys_df, table_df, key)
    filtered = table_df.filter(
        f"{key[0]} IN ({', '.join(f'{value}L' for (value,) in values) or 'NULL'})"
    )
    return (
        keys_df.join(filtered, list(key))
        if _is_broadcastable(keys_df)
        else join_lookup(keys_df, filtered, key)
    )


def bloom_filter_condition(rows: DataFrame, keys_df: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate matching all `rows` whose `key` is in `keys_df`, with few false positives.

    Applied before a join, it keeps most of a large table out of the shuffle. It is never null. `keys_df` is read twice.
    """
    keys = keys_df.select(F.col(key).try_cast(rows.schema[key].dataType).alias(key))
    num_words = min(keys.count() // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words)).cast("int")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, shiftright(hash(`{key}`), {shift}) & 63)"
            for shift in (0, 6, 12)
        )
    )
    nonzero_words = (
        keys.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitset_df = rows.sparkSession.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, num_words], words)})
    )
    return F.get(bitset_df.scalar(), word_index).bitwiseAND(mask) == mask


def _is_broadcastable(rows: DataFrame) -> bool:
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _salts_of_hot_keys(hashes: DataFrame) -> list[tuple[int, int]]:
    """Return the hash and number of salt buckets for each hot key.

    At most n keys can each hold 1/n of the rows or more, so the top n include every key that could skew a task.
    """
    max_salts = _SALTS_PER_TASK * int(
        hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_counts = (
        hashes.sample(_SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") > _SAMPLED_ROWS_PER_HOT_KEY)
        .orderBy(F.desc("count"))
        .take(max_salts)
    )
    return [
        (key_hash, min(count // _SAMPLED_ROWS_PER_HOT_KEY + 1, max_salts))
        for key_hash, count in hot_keys
    ]


def assign_ordered_blocks(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition each key's ordered rows into contiguous blocks, adding the partition id as ``block``.

    An ordered scan can then run per block, followed by a small second pass that combines the per-block results.
    Block boundaries are resampled each time the result is evaluated, so use it only once.
    """
    return rows.repartitionByRange(*key, *order).withColumn(
        "block", F.spark_partition_id()
    )


def with_previous_row(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of `columns` from the key's preceding row, null for its first row.

    Equivalent to ``lag`` without a window over the whole key. The lag is computed within each block, and only each
    block's first and last rows go through a cross-block window.
    """
    lagged = F.lag(F.struct(*columns))
    block_window = Window.partitionBy(*key, "block").orderBy(*order)
    blocks = assign_ordered_blocks(rows, key, order).withColumns(
        {
            "previous": lagged.over(block_window),
            "_is_last": F.lead(F.lit(False), default=True).over(block_window),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("_is_last")
    boundary_window = Window.partitionBy(
        *key, F.when(~is_boundary, F.col("block"))
    ).orderBy(*order)
    return blocks.withColumn(
        "previous", F.coalesce("previous", lagged.over(boundary_window))
    ).drop("block", "_is_last")
