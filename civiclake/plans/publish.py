"""Publish tables as plain Parquet folders that other tools can read directly by path."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.runtime import run_concurrently
from civiclake.sources.tables import Table

_CATALOGUE = "table_name string, column_name string, data_type string, row_count bigint, null_count bigint, folder string"


class OpenTablePublisher:
    """Writes each table version to its own folder and tracks the current version in the ``catalogue``.

    The catalogue is overwritten last, so after an interruption it still points to the complete previous snapshot.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out
        self.catalogue = Table(spark, f"{out}/catalogue", schema=_CATALOGUE)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Publish the given tables atomically. Other tables keep their last published version."""
        entries = run_concurrently(
            self.spark,
            *[partial(self._publish, name, df) for name, df in tables.items()],
        )
        unchanged_entries = self.catalogue.read().filter(
            ~F.col("table_name").isin(*tables)
        )
        self.catalogue.overwrite(reduce(DataFrame.union, entries, unchanged_entries))

    def folders(self) -> dict[str, str]:
        return dict(self.catalogue.read().select("table_name", "folder").collect())

    def _publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table, read it back as plain Parquet and return a catalogue entry for each column."""
        table = Table(self.spark, f"{self.out}/tables/{name}")
        table.overwrite(df)
        published_df = self.spark.read.parquet(table.folder())
        column_stats = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(column).isNull()).alias("null_count"),
            )
            for column, data_type in published_df.dtypes
        ]
        stats_df = published_df.agg(F.array(column_stats).alias("columns"))
        return stats_df.select(F.lit(name), F.inline("columns"), F.lit(table.folder()))
