"""Queries on the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators import gold, silver
from civiclake.operators.merge import EVENT_MERGE
from civiclake.operators.reconciliation import reconcile
from civiclake.plans.lakehouse import Lakehouse
from civiclake.plans.publish import OpenTablePublisher
from civiclake.plans.quality_gate import QualityGate
from civiclake.queries.ingestion import validate_records
from civiclake.runtime import materialize, scratch_dir
from civiclake.schema import FIELDS, KEY, SILVER_COLUMNS, UPDATABLE_FIELDS
from civiclake.sources.inputs import read_table


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean(validate_records(spark, data_dir)).select(*SILVER_COLUMNS)


def _build_merged_silver(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Build merged silver, pruned to the merge columns and `extra_cols` to reduce shuffle size."""
    target_df = silver_rows(spark, data_dir).select(KEY, *UPDATABLE_FIELDS, *extra_cols)
    return EVENT_MERGE.apply(
        target_df, silver.with_dates(_read_event_updates(spark, data_dir))
    )


def _read_event_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_updates")


def _create_lakehouse_with_silver(spark: SparkSession, data_dir: str) -> Lakehouse:
    lakehouse = Lakehouse(spark, scratch_dir(spark, "lakehouse"))
    lakehouse.silver.overwrite(silver_rows(spark, data_dir))
    return lakehouse


def lakehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers, with the change requests merged, and return the persisted gold counts."""
    lakehouse = Lakehouse(spark, scratch_dir(spark, "lakehouse"))
    lakehouse.run(
        validate_records(spark, data_dir), _read_event_updates(spark, data_dir)
    )
    return lakehouse.gold.read()


def lakehouse_from_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver from the unvalidated export files, which is the fallback when ingestion hasn't run."""
    output_dir = scratch_dir(spark, "lakehouse")
    lakehouse = Lakehouse(spark, output_dir)
    lakehouse.load_validated_or_raw(
        f"{output_dir}/validated",
        read_table(spark, data_dir, "export_files", spread=True),
    )
    return lakehouse.silver.read()


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table: each request's first valid record, with parsed dates, a cleaned title and a duration."""
    return _create_lakehouse_with_silver(spark, data_dir).silver.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change requests into the silver table and return the result."""
    lakehouse = _create_lakehouse_with_silver(spark, data_dir)
    lakehouse.merge(_read_event_updates(spark, data_dir))
    return lakehouse.silver.read()


def merge_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each batch of change requests independently, and flag those that would be rejected as ambiguous."""
    return EVENT_MERGE.check_batches(
        silver_rows(spark, data_dir), _read_event_updates(spark, data_dir)
    )


def merge_batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge or reject each batch of change requests in order, and return the silver table with row-level lineage."""
    lakehouse = _create_lakehouse_with_silver(spark, data_dir)
    lakehouse.merge_batches(_read_event_updates(spark, data_dir), tag="event_updates")
    return lakehouse.silver.read()


def publish_open_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish production, silver and gold as plain Parquet, before and after the merge, and return the catalogue."""
    lakehouse = _create_lakehouse_with_silver(spark, data_dir)
    output_dir = scratch_dir(spark, "publish")
    gate = QualityGate(spark, f"{output_dir}/quality")
    publisher = OpenTablePublisher(spark, f"{output_dir}/open")

    def publish(**extra_tables: DataFrame) -> None:
        lakehouse.gold.rebuild(lakehouse.silver.read())
        publisher.publish(
            {name: table.read() for name, table in lakehouse.open_tables().items()}
            | extra_tables
        )

    passed = gate.run(read_table(spark, data_dir, "reviewed_records")).passed
    publish(**{"production": gate.production.read()} if passed else {})
    lakehouse.merge(_read_event_updates(spark, data_dir))
    publish()
    return publisher.catalogue.read()


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver change feed: each change request's action, with the old and new venue and city."""
    return EVENT_MERGE.change_feed(
        silver_rows(spark, data_dir), _read_event_updates(spark, data_dir)
    )


def lookup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the post-merge venue and city of every changed request in the silver table."""
    changed_df = EVENT_MERGE.lookup(
        merge_upsert(spark, data_dir), _read_event_updates(spark, data_dir)
    )
    return changed_df.select(KEY, *UPDATABLE_FIELDS)


def enforced_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export files to bronze, and return each file's acceptance status and appended row count."""
    lakehouse = Lakehouse(spark, scratch_dir(spark, "lakehouse"))
    lakehouse.bronze.overwrite(validate_records(spark, data_dir).select(*FIELDS))
    outcomes = lakehouse.append_files(
        read_table(spark, data_dir, "export_files", spread=True)
    )
    return outcomes.select(
        "file_id",
        "accepted",
        F.size("unknown_names").alias("unknown_columns"),
        "rows_appended",
    )


def top_cities_and_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities and top ten event types by event count in merged silver."""
    return gold.top_labels(
        gold.summary_counts(_build_merged_silver(spark, data_dir, "event_type"))
    )


def gold_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate merged silver by city, event type and start month, with all subtotals."""
    return gold.cube(
        _build_merged_silver(
            spark, data_dir, "event_type", "start_date", "duration_days"
        )
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the gold city counts from the merge's net changes, and return each city's deltas."""
    pre_merge_df = materialize(
        silver_rows(spark, data_dir).select(KEY, *gold.SUMMARIES.values())
    )
    gold_tables = gold.GoldTables(spark, scratch_dir(spark, "gold"))
    gold_tables.rebuild(pre_merge_df)
    transitions = EVENT_MERGE.transitions(
        pre_merge_df, _read_event_updates(spark, data_dir), "city"
    )
    return gold_tables.refresh("events_by_city", transitions, tag="event_updates")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's row counts: rejected, dropped as duplicates, or loaded into silver."""
    return reconcile(
        read_table(spark, data_dir, "event_records"),
        _read_event_updates(spark, data_dir),
    )
