"""Data profiling for raw exports: exact null and duplicate counts, and single-pass sketches for very large inputs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize, create_small_df
from civiclake.schema import FIELDS, KEY

_MERGE_GROUPS = 1_024


def count_duplicates(records: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return the distinct rows over `fields` with their occurrence count in ``copies``. Nulls compare equal."""
    return records.groupBy(*fields).agg(F.count("*").alias("copies"))


def profile(row_counts: DataFrame, key: str = KEY) -> DataFrame:
    """Compute table size, nulls per field, duplicate rows and duplicate keys from the output of `count_duplicates`."""
    fields = [name for name in row_counts.columns if name != "copies"]
    null_cols = [f"nulls_{name}" for name in fields]
    per_key = row_counts.groupBy(key).agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("versions"),
        *[
            F.sum(F.when(F.col(name).isNull(), F.col("copies"))).alias(alias)
            for name, alias in zip(fields, null_cols)
        ],
    )
    totals = per_key.agg(
        F.sum("rows").alias("rows"),
        F.lit(len(fields)).cast("long").alias("columns"),
        *[F.sum(name).alias(name) for name in null_cols],
        F.sum(F.col("rows") - F.col("versions")).alias("duplicate_rows"),
        F.sum(F.col("rows") - 1).alias(f"duplicate_{key}s"),
    )
    return totals.fillna(0).unpivot([], None, "measure", "amount")


def _sketch_fields(
    records: DataFrame, fields: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Build partial sketches of all fields in one scan: ``column_name``, ``rows``, ``non_null`` and ``sketch``.

    Per-task sketches are merged in groups first, as there can be too many for a field's single final merge task.
    """
    partials = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null"),
            agg_fn(F.col(name)).alias("sketch"),
        )
        for name in fields
    ]
    grouped = records.select(
        *fields, (F.spark_partition_id() % _MERGE_GROUPS).alias("_group")
    ).groupBy("_group")
    return grouped.agg(
        F.count("*").alias("rows"), F.array(partials).alias("fields")
    ).select("rows", F.inline("fields"))


def distinct_estimates(
    records: DataFrame, fields: Sequence[str] = FIELDS, precision_bits: int = 14
) -> DataFrame:
    """Return the non-null count and HyperLogLog cardinality estimate per field. 14 bits give about 0.8% error."""

    def build_sketch(value: Column) -> Column:
        # Hash the value first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), precision_bits
        )

    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "distinct_estimate"
    )
    zeros = create_small_df(
        records.sparkSession,
        [(name, 0) for name in fields],
        "column_name string, non_null bigint",
    )
    partials = _sketch_fields(records, fields, build_sketch).unionByName(
        zeros, allowMissingColumns=True
    )
    per_field = partials.groupBy("column_name")
    field_order = F.array_position(F.lit(list(fields)), F.col("column_name"))
    return per_field.agg(F.sum("non_null").alias("non_null"), estimate).orderBy(
        field_order
    )


def frequent_values(
    records: DataFrame, fields: Sequence[str] = FIELDS, support: float = 0.01
) -> DataFrame:
    """Find heavy hitters: all non-null values with relative frequency above `support`, and none below half of it.

    The sketch tracks enough values to keep each estimate within a tenth of `support`.
    """
    k = F.lit(int(2 / support))
    max_tracked = F.lit(int(40 / support))
    partials = _sketch_fields(
        records,
        fields,
        lambda col: F.call_function("approx_top_k_accumulate", col, max_tracked),
    )
    merged = partials.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
    )
    top_k = merged.select(
        "column_name",
        "rows",
        F.inline(F.call_function("approx_top_k_estimate", "sketch", k)),
    )
    frequent = top_k.filter(
        F.col("item").isNotNull() & (F.col("count") >= F.col("rows") * 0.75 * support)
    )
    return frequent.select(
        "column_name",
        F.col("item").alias("field_value"),
        F.col("count").alias("count_estimate"),
    )


def find_conflicting_versions(
    records: DataFrame, key: str = KEY, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the keys that have conflicting record versions, along with the fields that differ.

    Duplicate keys are rare, so they are found first, without reading the other fields, and only their rows compared.
    """
    per_key = records.filter(F.col(key).isNotNull()).groupBy(key)
    duplicate_keys = materialize(
        per_key.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("delivery_id").alias("deliveries"),
            F.min("row_no").alias("first_row_no"),
        ).filter(F.col("row_count") > 1)
    )
    versions = (
        join_lookup(records, duplicate_keys.select(key), [key], "left_semi")
        .select(*fields)
        .distinct()
    )

    def differs(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    version_diffs = versions.groupBy(key).agg(
        F.count("*").alias("versions"),
        F.concat_ws(
            ",", *[F.when(differs(name), name) for name in fields if name != key]
        ).alias("differing_fields"),
    )
    return (
        version_diffs.filter(F.col("versions") > 1)
        .join(duplicate_keys, key)
        .select(
            key,
            "row_count",
            "versions",
            "deliveries",
            "first_row_no",
            "differing_fields",
        )
    )
