"""Queries on CSV exports, validation and messages."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators import messages, validation
from civiclake.plans.ingest import IngestJob
from civiclake.runtime import scratch_dir
from civiclake.schema import FIELDS
from civiclake.sources import csv_files
from civiclake.sources.inputs import read_table
from civiclake.sources.tables import Table
from civiclake.sources.topics import FileTopic


def _read_event_records(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "event_records", spread).select(
        "row_no", *FIELDS
    )


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export files and two canary records through the topic, and return each message's validation result."""
    records = csv_files.parse_records_by_name(
        read_table(spark, data_dir, "export_files", spread=True)
    )
    leading_files = csv_files.first_non_empty_files(
        read_table(spark, data_dir, "export_files"), len(messages.CANARY_FAULTS)
    )
    job = IngestJob(spark, scratch_dir(spark, "ingest"))
    job.run(
        records,
        csv_files.RECORD_ORDER,
        leading=csv_files.parse_records_by_name(leading_files),
    )
    return job.verdicts()


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all records in the export files, mapping columns by their Arabic or English headers."""
    return csv_files.parse_records_by_name(
        read_table(spark, data_dir, "export_files", spread=True)
    )


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headers observed in the export files, to detect unknown or reordered columns."""
    return csv_files.header_drift(read_table(spark, data_dir, "export_files"))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event records to a CSV folder and read them back."""
    records = _read_event_records(spark, data_dir)
    path = f"{scratch_dir(spark, 'export')}/events"
    csv_files.write_csv(records, path)
    return csv_files.read_csv(spark, path, records.schema)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid event records, with whitespace trimmed from the validated fields."""
    return validation.valid_records(_read_event_records(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the invalid event records and their errors for correction, and read them back."""
    rejected_table = Table(spark, scratch_dir(spark, "rejected"))
    rejected_table.overwrite(
        validation.invalid_records(_read_event_records(spark, data_dir))
    )
    return rejected_table.read()


def rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by field and rule."""
    return validation.rule_failures(_read_event_records(spark, data_dir))


def rejections_by_organiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organiser's rejected record count and most frequent error field."""
    return validation.rejections_by_sender(
        _read_event_records(spark, data_dir), "entity"
    )


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every event record to a new topic, and read back the payloads with their decoded fields."""
    topic = FileTopic(spark, scratch_dir(spark, "topic"))
    topic.publish(messages.encode(_read_event_records(spark, data_dir, spread=True)))
    return messages.decode(topic.read()).select("payload", *FIELDS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the nine fields of every message, and flag whether its payload is a well-formed JSON object."""
    messages_df = read_table(spark, data_dir, "event_messages", spread=True)
    return messages.decode(messages_df).select("msg_offset", "well_formed", *FIELDS)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types observed in the message payloads."""
    return messages.schema_drift(
        read_table(spark, data_dir, "event_messages", spread=True)
    )
