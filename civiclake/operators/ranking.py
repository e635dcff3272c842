"""Per-group ranking: deduplication and top-k."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 256


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows per group by `order`, with a 1-based ``rank``. Null keys form their own group.

    Spark limits each group to `k` rows per task before the shuffle (a partial ``WindowGroupLimit``), so a skewed
    group is never sent to one task in full. When `k` is too large for that optimization, a salted pass is used.
    """

    def select_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_k(
            df, *group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALT_BUCKETS))
        )
    return select_top_k(df, *group_cols)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row by `order`, or an arbitrary row if no order is given."""
    return top_k_per_group(df, key, order or key, 1).drop("rank")


def preview(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    return df.orderBy(*order).limit(n)


def draw(df: DataFrame, key: Sequence[str], n: int, total_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of `n` rows out of `total_rows`.

    Rows are prefiltered to a few times `n`, so the data collected by the sort doesn't grow with the task count.
    """
    normalized_hash = F.xxhash64(*key) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash <= (2 * n + 100) / max(total_rows, 1))
        .orderBy(normalized_hash)
        .limit(n)
    )
