"""Input conventions for document tables, and Spark transformations shared by the operators.

Unless an operator documents otherwise:

- it reads only ``doc_id`` and ``text``, so other columns may have any name;
- null text is treated as an empty string, and text is never truncated;
- rows with a null ``doc_id`` are dropped, since results could not reference them;
- duplicate rows are counted and returned once per occurrence;
- empty input produces an empty result with the usual schema.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.runtime import create_small_df

# Narrow numeric tables are broadcast up to this row count. Larger ones are shuffled.
_MAX_BROADCAST_ROWS = 1_000_000

_MAX_LABELS = 1024


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, keeping all columns."""
    return docs.filter(F.col("doc_id").isNotNull())


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` columns, followed by `extra_columns`."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_columns
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether a document is in `fold`. Only the id is hashed, so splits are stable as the corpus changes."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of ids and numbers if it is small, so joins don't shuffle text."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= _MAX_BROADCAST_ROWS
        else materialized_df
    )


def with_global_start(materialized_df: DataFrame) -> DataFrame:
    """Convert ``start`` from a token offset within each ``part`` to a global offset across all parts, in order.

    The prefix sum runs over one ``n_tokens`` total per task that wrote the table.
    """
    part_totals = sorted(
        materialized_df.groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    prefix_sums = accumulate((total for _, total in part_totals), initial=0)
    part_offsets = [
        (part, offset) for (part, _), offset in zip(part_totals, prefix_sums)
    ]
    with_offsets = materialized_df.join(
        F.broadcast(
            create_small_df(
                materialized_df.sparkSession, part_offsets, "part bigint, shift bigint"
            )
        ),
        "part",
    )
    return with_offsets.withColumn("start", F.col("start") + F.col("shift")).drop(
        "part", "shift"
    )


def sample_per_label(df: DataFrame, max_rows: int) -> DataFrame:
    """Draw a stratified sample by id hash, with an equal quota for each non-null ``label``.

    The target size is 10% below `max_rows`, so the hash determines the sample, not the limit that a caller applies
    after reducing the rows. ``weight`` is the number of rows with the same label that each sampled row represents.
    """
    df = df.filter(F.col("label").isNotNull())
    label_counts = df.groupBy("label").count().take(_MAX_LABELS + 1)
    if len(label_counts) > _MAX_LABELS:
        raise ValueError(f"a classifier can tell at most {_MAX_LABELS} labels apart")
    quota = 0.9 * max_rows / max(len(label_counts), 1)
    weights = [(label, max(count / quota, 1.0)) for label, count in label_counts]
    schema = f"label {df.schema['label'].dataType.simpleString()}, weight double"
    weighted = df.join(
        F.broadcast(create_small_df(df.sparkSession, weights, schema)), "label"
    )
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    return weighted.filter(hash_fraction * F.col("weight") < 1)
