"""CSV readers and writers.

Exports from different sources have different headers, so they are loaded as a table with one row per file
(``file_id``, ``content``) and each file is mapped by its own header. Files with a single known schema, including
those written here, use Spark's CSV reader.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake.functions import csv_text
from civiclake.schema import ARABIC_HEADERS, FIELDS
from civiclake.sources import storage

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

RECORD_ORDER = ("file_id", "record_no")

# Records are repartitioned in consecutive blocks of this size, so a large file doesn't create a straggler task.
RECORDS_PER_RUN = 1_000

# Multiline CSV files are not splittable, so cap the size of each output file.
_MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with UTF-8 CSV with headers. It round-trips through `read_csv`, but empty strings become null.

    New files are written to a staging folder, and the old folder is moved under `get_history_path` only once they are
    complete. Nothing is deleted, and a path containing anything other than previous output is rejected.
    """
    spark = rows.sparkSession
    history_prefix = f"{get_history_path(path)}/{uuid.uuid4().hex}"
    if not storage.has_success_marker(spark, path):
        if unexpected_files := [
            name
            for name in storage.list_folder(spark, path)
            if not name.startswith(("part-", "_"))
        ]:
            raise FileExistsError(
                f"{path} holds files that Spark didn't write, such as {unexpected_files[0]}"
            )
    rows.write.options(
        maxRecordsPerFile=_MAX_RECORDS_PER_FILE, **storage.SUCCESS_MARKER_OPTIONS
    ).csv(
        f"{history_prefix}-pending",
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    if storage.exists(spark, path):
        storage.rename(spark, path, f"{history_prefix}-replaced")
    storage.rename(spark, f"{history_prefix}-pending", path)


def get_history_path(path: str) -> str:
    """Return the folder where `write_csv` archives previous outputs of `path`. They don't expire automatically."""
    return f"{path.rstrip('/')}.history"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`. A header that doesn't match `schema` is an error."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        lineSep="\n",
        multiLine=True,
        enforceSchema=False,
    )


def read_uniform_export(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read exports that all share one header, as strings. Arabic headers are renamed and other columns pass through.

    Files are streamed, so they may be of any size. If no cell contains a line break, ``multi_line=False`` also lets
    Spark split each file across tasks.
    """
    rows = spark.read.csv(path, header=True, escape='"', multiLine=multi_line)
    return rename_by_name(rows.replace(list(NULL_MARKERS), None))


def rename_by_name(
    rows: DataFrame, headers: Mapping[str, str] = ARABIC_HEADERS
) -> DataFrame:
    return rows.withColumnsRenamed({header: name for name, header in headers.items()})


def rename_by_position(
    rows: DataFrame, field_names: Sequence[str] = FIELDS
) -> DataFrame:
    """Rename the leading columns to `field_names`, regardless of their headers. Other columns keep their names."""
    if len(rows.columns) < len(field_names):
        raise ValueError(
            f"expected at least {len(field_names)} columns, found {len(rows.columns)}"
        )
    return rows.toDF(*field_names, *rows.columns[len(field_names) :])


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file under `path` as one row. The file path is its ``file_id`` and determines the order."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
    )


def with_file_header(files: DataFrame) -> DataFrame:
    return files.withColumn("header", csv_text.header("content"))


def parse_records_by_name(
    files: DataFrame, headers: Mapping[str, str] = ARABIC_HEADERS
) -> DataFrame:
    """Parse export files into records with ``file_id``, ``record_no`` and the untrimmed fields.

    Each field is read from the first column whose header matches its name or its entry in `headers`. It is null if
    the column or cell is missing or the value is one of `NULL_MARKERS`.
    """

    def find_position(column_name: str) -> Column:
        return F.nullif(F.array_position("header", column_name), F.lit(0)).cast("int")

    positions = F.array(
        [
            F.least(find_position(name), find_position(header))
            for name, header in headers.items()
        ]
    )
    return _parse_records(
        with_file_header(files).withColumn("positions", positions),
        list(headers),
        NULL_MARKERS,
    )


def parse_records_by_position(
    files: DataFrame, field_names: Sequence[str] = FIELDS
) -> DataFrame:
    """Parse export files into records, mapping the leading columns to `field_names`. Only empty cells are null.

    Files with too few columns are skipped; `find_files_with_too_few_columns` lists them.
    """
    valid_files = with_file_header(files).filter(F.size("header") >= len(field_names))
    return _parse_records(
        valid_files.withColumn(
            "positions", F.lit(list(range(1, len(field_names) + 1)))
        ),
        field_names,
        [""],
    )


def first_non_empty_files(files: DataFrame, count: int) -> DataFrame:
    """Return the first `count` files that contain a record. Checks only their first two lines, without a full parse."""
    return files.filter(csv_text.has_record("content")).orderBy("file_id").limit(count)


def find_files_with_too_few_columns(
    files: DataFrame, field_names: Sequence[str] = FIELDS
) -> DataFrame:
    column_counts = with_file_header(files).select(
        "file_id", "file_name", F.size("header").alias("columns")
    )
    return column_counts.filter(F.col("columns") < len(field_names))


def header_drift(
    files: DataFrame, headers: Mapping[str, str] = ARABIC_HEADERS
) -> DataFrame:
    """Summarize each column header: the ``field`` it maps to, if any, and the files and positions it occurs in."""
    columns = files.select(
        "file_id", F.posexplode(csv_text.header("content")).alias("index", "header")
    )
    field = F.coalesce(
        *[
            F.when(F.col("header").isin(name, header), name)
            for name, header in headers.items()
        ]
    )
    return columns.groupBy("header", field.alias("field")).agg(
        F.count_distinct("file_id").alias("files"),
        F.min("file_id").alias("first_file_id"),
        (F.min("index") + 1).alias("first_position"),
        (F.max("index") + 1).alias("last_position"),
    )


def _parse_records(
    files: DataFrame, field_names: Sequence[str], null_markers: Sequence[str]
) -> DataFrame:
    lines = files.select(
        "file_id",
        "positions",
        F.posexplode(csv_text.records("content")).alias("line", "record"),
    )
    spark = files.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    records = lines.filter(F.col("line") > 0).repartition(
        num_partitions, "file_id", F.floor(F.col("line") / RECORDS_PER_RUN)
    )
    cells = F.transform(csv_text.cells("record"), csv_text.unquote)
    parsed = records.withColumn(
        "cells",
        F.transform(cells, lambda cell: F.when(~cell.isin(*null_markers), cell)),
    )
    fields = [
        F.try_element_at("cells", F.get("positions", index)).alias(name)
        for index, name in enumerate(field_names)
    ]
    return parsed.select(
        "file_id", F.col("line").cast("long").alias("record_no"), *fields
    )
