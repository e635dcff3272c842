"""Merge a sequence of change batches, each one atomically, using a few passes over the combined changes.

A batch is rejected if two of its rows match the same target row, that is, if it has a duplicate key that already
exists in the table when the batch is applied. This depends only on the few batches that share such a key, so those
are resolved first. Each key's final state then follows from its first and last accepted batch.
"""

from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import digest
from civiclake.operators.merge import EVENT_MERGE, MergeSpec
from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize, create_small_df

BATCH_ID_COLUMN = "batch_id"

# Chains of dependent batches are resolved in one pass on the driver once at most this many claims remain.
CLAIMS_IN_ONE_SWEEP = 200_000


class BatchMergeResult(NamedTuple):
    """`rows` is the merged table, with ``inserted_by`` and ``last_batch_id``. `outcomes` has ``batch_id``,
    ``accepted`` and ``ambiguous_id``: one row per accepted batch, and one per ambiguous key of a rejected batch.
    """

    rows: DataFrame
    outcomes: DataFrame


def merge_batches(
    target: DataFrame, changes: DataFrame, spec: MergeSpec = EVENT_MERGE
) -> BatchMergeResult:
    """Merge batches in ``batch_id`` order. A batch inserts all its unmatched rows, even if they share a new key."""
    key = spec.key
    has_key = F.col(spec.key).isNotNull()
    batch_keys = materialize(
        changes.filter(has_key)
        .groupBy(BATCH_ID_COLUMN, key)
        .agg((F.count("*") > 1).alias("repeated"))
    )
    target_keys = target.select(key, F.lit(True).alias("present")).distinct()
    batch_keys = materialize(
        join_lookup(batch_keys, target_keys, [key], "left").fillna(False, ["present"])
    )
    rejected = materialize(_find_rejected_batches(batch_keys, key))

    accepted = materialize(
        join_lookup(changes, rejected, [BATCH_ID_COLUMN], "left_anti")
    )
    key_history = (
        accepted.filter(has_key)
        .groupBy(key)
        .agg(
            F.min(BATCH_ID_COLUMN).alias("first"),
            F.max(BATCH_ID_COLUMN).alias("last"),
            F.max_by(F.struct(*spec.updated), BATCH_ID_COLUMN).alias("new"),
        )
    )
    key_history = materialize(
        key_history.join(target_keys, key, "left").fillna(False, ["present"])
    )

    new_keys = key_history.filter(~F.col("present")).withColumn(
        BATCH_ID_COLUMN, F.col("first")
    )
    inserted = join_lookup(
        accepted.filter(has_key), new_keys, [key, BATCH_ID_COLUMN]
    ).unionByName(
        accepted.filter(~has_key).withColumn("last", F.col(BATCH_ID_COLUMN)),
        allowMissingColumns=True,
    )
    audit_columns = {
        "inserted_by": F.col(spec.order),
        "last_batch_id": F.col(BATCH_ID_COLUMN),
    }
    merged = join_lookup(target, key_history, [key], "left").unionByName(
        inserted.withColumns(audit_columns), allowMissingColumns=True
    )
    is_matched = F.col("present") | (F.col("last") > F.col("first"))
    updated_columns = {
        name: F.when(is_matched, F.col("new")[name]).otherwise(F.col(name))
        for name in spec.updated
    }
    merged = merged.withColumns(
        updated_columns | {"last_batch_id": F.coalesce("last", "last_batch_id")}
    )

    duplicate_keys = join_lookup(
        batch_keys.filter("repeated"), key_history.select(key, "first"), [key], "left"
    )
    ambiguous = duplicate_keys.filter(
        F.col("present") | (F.col("first") < F.col(BATCH_ID_COLUMN))
    )
    outcomes = ambiguous.select(
        BATCH_ID_COLUMN,
        F.lit(False).alias("accepted"),
        F.col(key).alias("ambiguous_id"),
    ).unionByName(
        accepted.select(BATCH_ID_COLUMN, F.lit(True).alias("accepted")).distinct(),
        allowMissingColumns=True,
    )
    return BatchMergeResult(
        merged.select(*dict.fromkeys([*target.columns, *audit_columns])), outcomes
    )


def _find_rejected_batches(batch_keys: DataFrame, key: str) -> DataFrame:
    """Return the ids of the batches to reject. A claim is a (batch, key) pair for a new key that some batch duplicates.
    Each iteration accepts batches with no earlier conflicting claim, and rejects those duplicating a key they insert.
    """
    rejected = [
        materialize(
            batch_keys.filter("repeated AND present").select(BATCH_ID_COLUMN).distinct()
        )
    ]
    candidates = join_lookup(
        batch_keys.filter("NOT present"), rejected[0], [BATCH_ID_COLUMN], "left_anti"
    )
    claims = join_lookup(
        candidates,
        candidates.filter("repeated").select(key).distinct(),
        [key],
        "left_semi",
        batch_keys,
    )
    claims = materialize(
        claims.select(
            BATCH_ID_COLUMN, digest(F.col(key).cast("string")).alias("key"), "repeated"
        )
    )
    while not claims.isEmpty():
        pending = materialize(_find_conflicting_batches(claims, claims))
        rejected.append(
            materialize(
                _find_conflicting_batches(
                    claims, join_lookup(claims, pending, [BATCH_ID_COLUMN], "left_anti")
                )
            )
        )
        claims = materialize(
            join_lookup(
                claims, pending.exceptAll(rejected[-1]), [BATCH_ID_COLUMN], "left_semi"
            )
        )
        if claims.count() <= CLAIMS_IN_ONE_SWEEP:
            rejected.append(_find_rejected_sequentially(claims))
            break
    return reduce(DataFrame.union, rejected)


def _find_conflicting_batches(claims: DataFrame, prior_claims: DataFrame) -> DataFrame:
    """Return the batches that duplicate a key claimed by an earlier batch in `prior_claims`."""
    first_claims = prior_claims.groupBy("key").agg(
        F.min(BATCH_ID_COLUMN).alias("first")
    )
    conflicts = join_lookup(claims.filter("repeated"), first_claims, ["key"]).filter(
        F.col("first") < F.col(BATCH_ID_COLUMN)
    )
    return conflicts.select(BATCH_ID_COLUMN).distinct()


def _find_rejected_sequentially(claims: DataFrame) -> DataFrame:
    inserted_keys, rejected = set(), []
    for batch_id, batch_claims in groupby(
        sorted(claims.collect()), lambda claim: claim[BATCH_ID_COLUMN]
    ):
        is_duplicate = {bytes(claim.key): claim.repeated for claim in batch_claims}
        if any(is_duplicate[key] for key in inserted_keys.intersection(is_duplicate)):
            rejected.append((batch_id,))
        else:
            inserted_keys.update(is_duplicate)
    return create_small_df(claims.sparkSession, rejected, f"{BATCH_ID_COLUMN} bigint")
