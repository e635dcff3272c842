"""Determine which rows of a rejected delivery can be released, and why the rest are held."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.quality import EVENT_QUALITY, QualityRules
from civiclake.operators.skew import join_lookup
from civiclake.operators.validation import validate
from civiclake.runtime import materialize
from civiclake.schema import FIELDS, KEY


def with_release_status(
    df: DataFrame, by: str = "delivery_id", rules: QualityRules = EVENT_QUALITY
) -> DataFrame:
    """Add a ``released`` flag and ``held_for``, the first check that a row fails within its delivery.

    Checks run in order: schema, accuracy, timeliness, consistency, uniqueness. Held rows are excluded from later
    checks, so a delivery's released rows pass the quality gate. Released rows are stripped; held rows are unchanged.
    """
    checked = rules.with_row_violations(
        validate(df.withColumn("given", F.struct(*FIELDS)))
    )
    hold_reason = F.when(~F.col("accepted"), "schema")
    for check in ("accuracy", "timeliness"):
        hold_reason = hold_reason.when(F.col(check) > 0, check)
    checked = materialize(
        checked.select("row_no", by, *FIELDS, "given", hold_reason.alias("held_for"))
    )

    valid_df = checked.filter(F.col("held_for").isNull())
    column = rules.same_per_request
    per_key = valid_df.groupBy(by, KEY).agg(
        F.min("row_no").alias("first"),
        F.count("*").alias("rows"),
        (F.min(column) != F.max(column)).alias("differ"),
    )
    conflict = F.when(F.col("differ"), "consistency").when(
        F.col("row_no") > F.col("first"), "uniqueness"
    )
    result = join_lookup(
        valid_df, per_key.filter(F.col("rows") > 1), [by, KEY], "left"
    ).withColumn("held_for", conflict)
    result = result.select(checked.columns).union(
        checked.filter(F.col("held_for").isNotNull())
    )

    is_released = F.col("held_for").isNull()
    fields = [
        F.when(is_released, F.col(name)).otherwise(F.col("given")[name]).alias(name)
        for name in FIELDS
    ]
    return result.select(
        "row_no", by, *fields, is_released.alias("released"), "held_for"
    )
