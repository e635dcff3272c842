"""Batch and streaming readers for job inputs.

Pass ``spread=True`` before expensive per-row work. A small table is then repartitioned across all cores, while a
large one keeps its input splits and is not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.runtime import materialize
from civiclake.schema import TABLE_SCHEMAS
from civiclake.sources import csv_files, storage

# A scan smaller than this per core has too few row groups to keep the cores busy.
_SMALL_SCAN_BYTES_PER_CORE = 4 * 1024 * 1024

# Streams process a backlog in micro-batches of this size per core, so an interruption loses little work.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its schema from `TABLE_SCHEMAS`."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_if_small(df, path) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table as a stream. See `read_table`."""
    path = f"{data_dir}/{name}.parquet"
    df = stream_parquet(spark, path, TABLE_SCHEMAS[name])
    return repartition_if_small(df, path) if spread else df


def stream_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Stream a Parquet file, or a folder that receives new files."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    folder, slash, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema).options(
        **file_stream_options(spark)
    )
    # The file source accepts a single file only if its path is a glob.
    return reader.parquet(f"{folder}{slash}{{{name}}}")


def scan_records(
    spark: SparkSession, path: str, uniform: bool = False, multi_line: bool = True
) -> tuple[DataFrame, Sequence[str]]:
    """Return event records from a ``.parquet`` path or CSV exports, and the columns that define their input order.

    With `uniform`, the CSV files are assumed to share one header and may be of any size. If no cell contains a line
    break, disabling `multi_line` also splits each file across tasks.
    """
    if _is_parquet(path):
        return ensure_order_column(spark.read.parquet(path))
    if uniform:
        return ensure_order_column(
            csv_files.read_uniform_export(spark, path, multi_line)
        )
    return (
        csv_files.parse_records_by_name(csv_files.read_export_files(spark, path)),
        csv_files.RECORD_ORDER,
    )


def ensure_order_column(records: DataFrame) -> tuple[DataFrame, Sequence[str]]:
    """Return the records and their ordering column, adding ``row_no`` in read order if they have none."""
    if order_cols := [
        name for name in ("row_no", "update_no") if name in records.columns
    ]:
        return (
            records.withColumn(order_cols[0], F.col(order_cols[0]).cast("bigint")),
            order_cols[:1],
        )
    return materialize(records.withColumn("row_no", F.monotonically_increasing_id())), [
        "row_no"
    ]


def read_records(
    spark: SparkSession,
    path: str,
    number: str = "row_no",
    uniform: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read records like `scan_records`, with the input order in a single column named by `number`."""
    records, order_cols = scan_records(spark, path, uniform, multi_line)
    if len(order_cols) == 1:
        return records.withColumnRenamed(order_cols[0], number)
    return materialize(
        records.orderBy(*order_cols).withColumn(number, F.monotonically_increasing_id())
    )


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    """Read questions from a ``.parquet`` path, or from text with one question per line."""
    if _is_parquet(path):
        return spark.read.parquet(path)
    lines = spark.read.text(path)
    return materialize(
        lines.select(
            (F.monotonically_increasing_id() + 1).alias("question_id"),
            F.col("value").alias("question"),
        )
    )


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a digest of the files' paths, sizes and modification times.

    When used as a run id, a rerun on the same input is treated as a restart.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(sorted(set(paths)))
    )
    digest = F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(28, 0)")
    )
    return files.agg(F.lower(F.hex(F.xxhash64(digest)))).first()[0]


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return options that cap the micro-batch size and lift the file age limit.

    By default, Spark skips files more than a week older than the newest one.
    """
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return {"maxBytesPerTrigger": str(batch_bytes), "maxFileAge": "36500d"}


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` across all cores if its input at `path` is too small to keep them busy."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        storage.size_in_bytes(df.sparkSession, path)
        < num_cores * _SMALL_SCAN_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if is_small else df
