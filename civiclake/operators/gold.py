"""Gold aggregates of the silver table, and their incremental maintenance."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.ranking import top_k_per_group
from civiclake.runtime import materialize, run_concurrently
from civiclake.sources.tables import Table

# Maps each gold table to the silver column it groups by.
SUMMARIES = {"events_by_city": "city", "events_by_type": "event_type"}


def count_by(silver: DataFrame, column: str) -> DataFrame:
    return silver.groupBy(column).count()


def summary_counts(
    silver: DataFrame, summaries: Mapping[str, str] = SUMMARIES
) -> DataFrame:
    """Compute all summaries in one pass, returning ``summary``, ``label`` and ``count``."""
    labels = [
        F.struct(F.lit(name).alias("summary"), F.col(col).alias("label"))
        for name, col in summaries.items()
    ]
    return silver.select(F.inline(F.array(labels))).groupBy("summary", "label").count()


def top_labels(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` largest groups of each summary, breaking ties by label."""
    ranked = top_k_per_group(
        counts, ["summary"], [F.desc("count"), F.asc_nulls_last("label")], n
    )
    return ranked.select("summary", "rank", "label", "count")


def apply_count_deltas(counts: DataFrame, deltas: DataFrame, column: str) -> DataFrame:
    """Add signed ``count`` deltas to the stored counts, dropping groups whose count reaches zero."""
    totals = (
        counts.unionByName(deltas).groupBy(column).agg(F.sum("count").alias("count"))
    )
    return totals.filter(F.col("count") != 0)


def compute_count_changes(
    counts: DataFrame, transitions: DataFrame, column: str
) -> DataFrame:
    """Break down how a merge's `transitions` change each group's count, without rescanning silver."""
    is_inserted = F.col("inserted")
    is_moved = ~is_inserted & ~F.col("before").eqNullSafe(F.col("after"))

    def build_flow(label_col: str, name: str, condition: Column) -> Column:
        return F.struct(
            F.col(label_col).alias(column),
            F.lit(name).alias("flow"),
            condition.cast("long").alias("count"),
        )

    flow_structs = F.array(
        build_flow("after", "moved_in", is_moved),
        build_flow("before", "moved_out", is_moved),
        build_flow("after", "inserted", is_inserted),
    )
    flows = transitions.select(F.inline(flow_structs)).filter(F.col("count") > 0)
    totals = (
        flows.unionByName(counts.withColumn("flow", F.lit("count_before")))
        .groupBy(column)
        .agg(
            *[
                F.sum(F.when(F.col("flow") == name, F.col("count")).otherwise(0)).alias(
                    name
                )
                for name in ("count_before", "moved_in", "moved_out", "inserted")
            ]
        )
    )
    return totals.withColumn(
        "count_after", F.expr("count_before + moved_in + inserted - moved_out")
    )


def cube(silver: DataFrame) -> DataFrame:
    """Compute event counts and total days for every combination of city, type and start month, with subtotals.

    ``rolled_up`` is the grouping id, with a bit set for each rolled-up column (city 4, type 2, month 1), which
    distinguishes subtotals from real nulls. Rows are pre-aggregated, so only the finest grain is expanded eightfold.
    """
    pre_aggregated = silver.groupBy(
        "city", "event_type", F.trunc("start_date", "month").alias("start_month")
    ).agg(F.count("*").alias("events"), F.sum("duration_days").alias("days"))
    totals = pre_aggregated.cube("city", "event_type", "start_month").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("events").alias("count"),
        F.coalesce(F.sum("days"), F.lit(0)).alias("total_days"),
    )
    return totals.select(
        "rolled_up", "city", "event_type", "start_month", "count", "total_days"
    )


class GoldTables:
    """The stored count tables, one for each entry in `SUMMARIES`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.tables = {
            name: Table(
                spark, f"{path}/{name}", schema=f"{column} string, count bigint"
            )
            for name, column in SUMMARIES.items()
        }

    def read(self) -> DataFrame:
        """Return the union of all tables as ``summary``, ``label`` and ``count``."""
        summary_dfs = [
            table.read().select(
                F.lit(name).alias("summary"),
                F.col(SUMMARIES[name]).alias("label"),
                "count",
            )
            for name, table in self.tables.items()
        ]
        return reduce(DataFrame.unionByName, summary_dfs)

    def rebuild(self, silver: DataFrame) -> None:
        """Recompute all summaries in one pass over silver."""
        counts = materialize(summary_counts(silver))
        counts_by_table = {
            name: counts.filter(F.col("summary") == name).select(
                F.col("label").alias(column), "count"
            )
            for name, column in SUMMARIES.items()
        }
        self._overwrite(counts_by_table, None)

    def adjust(self, added: DataFrame, removed: DataFrame | None, tag: str) -> None:
        """Increment the counts for added silver rows and decrement them for removed rows."""
        deltas = added.select(*SUMMARIES.values(), F.lit(1).alias("count"))
        if removed is not None:
            deltas = deltas.unionByName(
                removed.select(*SUMMARIES.values(), F.lit(-1).alias("count"))
            )
        adjusted = {
            name: apply_count_deltas(
                self.tables[name].read(), deltas.select(column, "count"), column
            )
            for name, column in SUMMARIES.items()
        }
        self._overwrite(adjusted, tag)

    def refresh(self, summary: str, transitions: DataFrame, tag: str) -> DataFrame:
        """Apply a merge's `transitions` to one table, idempotently per `tag`, and return the stored count changes."""
        counts_table = self.tables[summary]
        column = SUMMARIES[summary]
        changes_table = Table(self.spark, f"{self.path}/{summary}_movements/{tag}")
        changes_table.overwrite(
            compute_count_changes(counts_table.read(), transitions, column), tag
        )
        new_counts = changes_table.read().select(
            column, F.col("count_after").alias("count")
        )
        counts_table.overwrite(new_counts.filter(F.col("count") > 0), tag)
        return changes_table.read()

    def _overwrite(self, counts: Mapping[str, DataFrame], tag: str | None) -> None:
        run_concurrently(
            self.spark,
            *[
                partial(self.tables[name].overwrite, df, tag)
                for name, df in counts.items()
            ],
        )
