"""Row count reconciliation between the raw data and the silver table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.merge import EVENT_MERGE
from civiclake.operators.ranking import first_per_key
from civiclake.operators.validation import valid_records, validate
from civiclake.schema import KEY, UPDATABLE_FIELDS


def reconcile(
    records: DataFrame,
    changes: DataFrame,
    by: str = "delivery_id",
    order: str = "row_no",
) -> DataFrame:
    """Count the raw, rejected, duplicate and silver rows per delivery, and the silver rows modified by `changes`."""
    values = F.struct(*UPDATABLE_FIELDS)
    raw_counts = (
        validate(records)
        .groupBy(by)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~F.col("accepted")).alias("rejected_rows"),
        )
    )
    latest_changes = changes.groupBy(KEY).agg(
        F.max_by(values, EVENT_MERGE.order).alias("final")
    )
    silver_counts = (
        first_per_key(valid_records(records), [KEY], [order])
        .join(latest_changes, KEY, "left")
        .groupBy(by)
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_if(values != F.col("final")).alias("changed_rows"),
        )
    )
    counts = raw_counts.join(silver_counts, by, "left").fillna(
        0, ["silver_rows", "changed_rows"]
    )
    duplicates = F.expr("raw_rows - rejected_rows - silver_rows").alias(
        "duplicate_rows"
    )
    return counts.select(
        by, "raw_rows", "rejected_rows", duplicates, "silver_rows", "changed_rows"
    )
