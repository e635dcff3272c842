"""Encode records as JSON messages, and decode and validate those messages."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions import json_text
from civiclake.operators.validation import EVENT_RULES, Rules, valid_records, validate
from civiclake.schema import FIELDS

# Faults injected to verify that validation rejects bad records, one per canary message.
CANARY_FAULTS = ({"request_id": "WRONG-ID"}, {"start_date": "not a date"})


def encode(
    records: DataFrame, fields: Sequence[str] = FIELDS, position: str | None = None
) -> DataFrame:
    """Serialize each record to a JSON ``payload``, optionally adding ``position`` from a unique numeric column."""
    position_cols = (
        [F.col(position).cast("bigint").alias("position")] if position else []
    )
    return records.select(
        json_text.encode_object(fields).alias("payload"), *position_cols
    )


def decode(messages: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Parse ``payload`` into columns and add ``well_formed``. Missing or non-string members become null."""
    # Filters aren't pushed through a generator, so the payload is parsed once however many fields they test.
    parsed = messages.withColumn(
        "_object", F.explode(json_text.parse_members(F.col("payload"), fields))
    )
    members = F.col("_object")
    values = {field: json_text.string_member(members, field) for field in fields}
    return parsed.withColumns({"well_formed": members.isNotNull(), **values}).drop(
        "_object"
    )


def validate_messages(messages: DataFrame, rules: Rules = EVENT_RULES) -> DataFrame:
    """Decode and validate messages. A payload that isn't a single JSON object is rejected as ``malformed``."""
    well_formed = F.col("well_formed")
    return validate(decode(messages, list(rules)), rules).withColumns(
        {
            "error_field": F.when(well_formed, F.col("error_field")).otherwise(
                "payload"
            ),
            "error_rule": F.when(well_formed, F.col("error_rule")).otherwise(
                "malformed"
            ),
        }
    )


def accepted_events(messages: DataFrame) -> DataFrame:
    """Return ``msg_offset`` and the event fields of the messages that pass validation."""
    return valid_records(decode(messages)).select("msg_offset", *FIELDS)


def canaries(
    records: DataFrame,
    order: Sequence[str],
    faults: Sequence[Mapping[str, str]] = CANARY_FAULTS,
) -> DataFrame:
    """Build canaries that validation must reject by injecting one fault into each of the first records."""
    other_cols = [name for name in records.columns if name not in order]
    first_records = records.orderBy(*order).limit(len(faults))
    indexed = first_records.select(
        F.posexplode(F.sort_array(F.collect_list(F.struct(*order, *other_cols))))
    )
    canary_df = indexed.select(F.col("pos").alias("_canary"), "col.*")
    for index, fault in enumerate(faults):
        canary_df = canary_df.withColumns(
            {
                field: F.when(F.col("_canary") == index, value).otherwise(F.col(field))
                for field, value in fault.items()
            }
        )
    return canary_df.drop("_canary")


def has_canary_fault(faults: Sequence[Mapping[str, str]] = CANARY_FAULTS) -> Column:
    return reduce(
        operator.or_,
        [F.col(field) == value for fault in faults for field, value in fault.items()],
    )


def schema_drift(messages: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return the message count and offset range for each top-level member and JSON type."""
    objects = messages.select(
        "msg_offset",
        F.explode(json_text.parse_all_members(F.col("payload"))).alias("object"),
    )
    return (
        objects.select("msg_offset", F.inline(json_text.member_types(F.col("object"))))
        .groupBy("member", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .withColumn(
            "expected", F.col("member").isin(*fields) & (F.col("json_type") == "string")
        )
    )
