"""Query wrapper for the daily pipeline."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.plans.daily import DailyRun
from civiclake.queries.quality import EXPORTS
from civiclake.queries.search import word_vectors
from civiclake.runtime import run_concurrently, scratch_dir
from civiclake.sources.inputs import read_table


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline separately for each of the two exports, and return every task's status and row count."""
    changes = read_table(spark, data_dir, "event_updates")
    questions = read_table(spark, data_dir, "questions")
    embedder = word_vectors(spark, data_dir)

    def run_export(table_name: str) -> DataFrame:
        pipeline = DailyRun(spark, scratch_dir(spark, "daily"), embedder)
        pipeline.run(read_table(spark, data_dir, table_name), changes, questions)
        return pipeline.tasks().select(F.lit(table_name).alias("source_table"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *[partial(run_export, name) for name in EXPORTS]),
    )
