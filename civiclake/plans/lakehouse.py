"""Medallion lakehouse: bronze stores records as strings, silver one cleaned row per request, and gold the counts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions import csv_text
from civiclake.operators import gold, silver
from civiclake.operators.batch_merge import merge_batches
from civiclake.operators.merge import EVENT_MERGE
from civiclake.operators.ranking import preview
from civiclake.operators.skew import bloom_filter_condition
from civiclake.plans.ingest import read_validated
from civiclake.runtime import cached, run_concurrently
from civiclake.schema import ARABIC_HEADERS, FIELDS, KEY, SILVER_COLUMNS
from civiclake.sources import csv_files, storage
from civiclake.sources.tables import SchemaMismatchError, Table

logger = logging.getLogger(__name__)


class Lakehouse:
    """Bronze, silver and gold under one folder. Writes are atomic, so an interruption leaves no partial write."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.bronze = Table(spark, f"{out}/bronze")
        self.silver = Table(spark, f"{out}/silver", key=[KEY])
        self.gold = gold.GoldTables(spark, f"{out}/gold")
        self.merged_batches = Table(spark, f"{out}/merged_batches")
        self.appended_files = Table(spark, f"{out}/appended_files")
        self.skipped_files = Table(spark, f"{out}/skipped_files")

    def run(self, validated_df: DataFrame, changes: DataFrame | None = None) -> dict:
        """Rebuild all layers from validated records, merging `changes` before aggregating gold. Returns `report`."""
        self.load(validated_df)
        return self.finish(changes)

    def load(self, records: DataFrame, order_by: Sequence[str] = ("row_no",)) -> None:
        """Overwrite bronze with the records and their `order_by` columns, then rebuild silver from the bronze table."""
        self.bronze.overwrite(records.select(*order_by, *FIELDS))
        self.silver.overwrite(
            silver.clean(self.bronze.read(), order_by).select(*SILVER_COLUMNS)
        )

    def load_validated_or_raw(
        self, validated_path: str, export_files: DataFrame
    ) -> None:
        """Load the validated ingestion output. If there is none, fall back to raw files parsed by column position."""
        if any(
            storage.exists(self.spark, path)
            for path in (validated_path, csv_files.get_history_path(validated_path))
        ):
            self.load(read_validated(self.spark, validated_path))
            return
        run_concurrently(
            self.spark,
            lambda: self.load(
                csv_files.parse_records_by_position(export_files),
                csv_files.RECORD_ORDER,
            ),
            lambda: self.skipped_files.overwrite(
                csv_files.find_files_with_too_few_columns(export_files)
            ),
        )
        logger.info(
            "loaded raw files, as there is nothing at %s; %d files have too few columns and are listed in %s",
            validated_path,
            self.skipped_files.read().count(),
            self.skipped_files.path,
        )

    def finish(self, changes: DataFrame | None = None) -> dict:
        """Run the post-load steps: merge `changes`, rebuild gold and verify schema enforcement. Returns `report`."""
        if changes is not None:
            self.merge(changes)
        self.gold.rebuild(self.silver.read())
        self._prove_enforcement()
        report = self.report()
        logger.info("lakehouse built: %s", report)
        return report

    def merge(self, changes: DataFrame, tag: str | None = None) -> None:
        """Upsert change requests into silver. Their dates are parsed, but they are neither validated nor cleaned.

        Rows that cannot match any change are copied without a shuffle.
        """
        silver_df = self.silver.read().select(*SILVER_COLUMNS)
        might_match = bloom_filter_condition(silver_df, changes, KEY)
        merged_df = EVENT_MERGE.apply(
            silver_df.filter(might_match), silver.with_dates(changes)
        )
        self.silver.overwrite(
            merged_df.unionByName(silver_df.filter(~might_match)), tag
        )

    def merge_batches(self, changes: DataFrame, tag: str) -> DataFrame:
        """Merge change requests batch by batch, rejecting ambiguous batches entirely. Returns the persisted outcomes.

        All accepted batches are committed to silver in one write, and each row records its source change and batch.
        Idempotent per `tag` until the next load.
        """
        tag = f"{self.bronze.generation()}.{tag}"
        if not self.silver.has(tag):
            merge_result = merge_batches(self.silver.read(), silver.with_dates(changes))
            self.merged_batches.overwrite(merge_result.outcomes)
            self.silver.overwrite(merge_result.rows, tag)
        return self.merged_batches.read()

    def append_files(self, files: DataFrame, tag: str | None = None) -> DataFrame:
        """Append export files to bronze, rejecting an entire file if it has a column that is not in the bronze schema.

        Persists and returns, per ``file_id``: ``accepted``, the ``unknown_names`` in its header and ``rows_appended``.
        With a `tag`, retrying an interrupted call writes no duplicates. After a completed call, the same files are
        treated as resubmissions and are appended again.
        """
        headers = {
            name: ARABIC_HEADERS[name]
            for name in self.bronze.read().columns
            if name in ARABIC_HEADERS
        }
        unknown_names = F.filter(
            csv_text.header("content"),
            lambda name: ~name.isin(*headers, *headers.values()),
        )
        checked_df = files.withColumn("unknown_names", unknown_names).withColumn(
            "accepted", F.size("unknown_names") == 0
        )
        tag = (
            tag
            and f"{self.bronze.generation()}.{self.appended_files.generation()}.{tag}"
        )
        with cached(
            csv_files.parse_records_by_name(checked_df.filter("accepted"), headers)
        ) as records:
            self.bronze.append(records.select(*headers), tag)
            row_counts = records.groupBy("file_id").agg(
                F.count("*").alias("rows_appended")
            )
            outcomes = checked_df.select("file_id", "accepted", "unknown_names").join(
                row_counts, "file_id", "left"
            )
            self.appended_files.overwrite(outcomes.fillna(0, ["rows_appended"]))
        return self.appended_files.read()

    def open_tables(self) -> dict[str, Table]:
        """Return the tables exposed to external consumers."""
        return {"silver": self.silver, **self.gold.tables}

    def report(self) -> dict:
        """Return each table's row count and a five-row preview of silver."""
        tables = {"bronze": self.bronze, **self.open_tables()}
        sample = preview(
            self.silver.read().select(
                KEY, "entity", "city", "start_date", "duration_days"
            ),
            [F.asc_nulls_last(KEY)],
        )
        rows, *counts = run_concurrently(
            self.spark,
            sample.collect,
            *[table.read().count for table in tables.values()],
        )
        return {
            "rows": dict(zip(tables, counts)),
            "preview": [row.asDict() for row in rows],
        }

    def _prove_enforcement(self) -> None:
        try:
            self.bronze.append(
                self.bronze.read().limit(0).withColumn("budget", F.lit(""))
            )
        except SchemaMismatchError as exc:
            logger.info("bronze refused a trial append: %s", exc)
        else:
            raise RuntimeError("bronze accepted a column that it doesn't have")
