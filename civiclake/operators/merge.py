"""Upserts: matched keys have selected columns updated, and rows with an unmatched or null key are inserted."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.skew import join_lookup, with_previous_row
from civiclake.runtime import materialize
from civiclake.schema import KEY, UPDATABLE_FIELDS
from civiclake.sources.tables import Table


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows in a merge match the same target row."""


@dataclass(frozen=True)
class MergeSpec:
    """Merge rules: changes match on `key`, overwrite the `updated` columns, and apply in ascending `order`.

    Non-null keys must be unique in the target.
    """

    key: str = KEY
    updated: Sequence[str] = UPDATABLE_FIELDS
    order: str = "update_no"

    def net(self, changes: DataFrame) -> DataFrame:
        """Compact a change log into one source row per key, equivalent to applying the changes in order.

        The first change would insert the row and the last would set its updated columns, so only those two are
        needed. Changes with a null key pass through unchanged.
        """
        return self._folded(changes).unionByName(changes.filter(~self._has_key))

    def apply(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the full target after applying a change log."""
        merged = self._joined(
            target, self._folded(changes.select(self.order, *target.columns)), "full"
        )
        return self._with_keyless(merged, changes)

    def written_rows(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return only the rows that `source` updates or inserts. No two source rows may match the same target row.

        With a small source, the target is scanned but not shuffled.
        """
        merged = self._joined(
            self.lookup(target, source), source.filter(self._has_key), "right"
        )
        return self._with_keyless(merged, source)

    def lookup(self, target: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return the target rows whose key appears in `keys_df`."""
        return target.join(
            keys_df.select(self.key).distinct(), self.key, "left_semi"
        ).select(target.columns)

    def changes_into(
        self, table: Table, changes: DataFrame, tag: str | None = None
    ) -> None:
        """Merge a change log into a stored table. The table is fully rewritten, so that reads need no join."""
        table.overwrite(self.apply(table.read(), changes), tag)

    def batch_into(
        self, table: Table, batch: DataFrame, tag: str | None = None
    ) -> None:
        """Upsert an unordered batch. Raises `AmbiguousMergeError` before writing if two rows match one target row."""
        target = table.read()
        duplicate_keys = batch.groupBy(self.key).count().filter(F.col("count") > 1)
        if ambiguous := self.lookup(target.select(self.key), duplicate_keys).take(5):
            raise AmbiguousMergeError(
                f"several source rows match, for example, {[row[0] for row in ambiguous]}"
            )
        table.upsert(self.written_rows(target, batch), tag)

    def check_batches(
        self, target: DataFrame, changes: DataFrame, batch_col: str = "batch_id"
    ) -> DataFrame:
        """Dry-run `batch_into` on each batch independently, reporting acceptance and the update and insert counts."""
        key_counts = materialize(changes.groupBy(batch_col, self.key).count())
        flagged = join_lookup(
            key_counts,
            target.select(self.key, F.lit(True).alias("known")),
            [self.key],
            "left",
        )
        totals = flagged.groupBy(batch_col).agg(
            F.sum("count").alias("source_rows"),
            F.count_if(F.col("known") & (F.col("count") > 1)).alias("ambiguous_ids"),
            F.count("known").alias("matches"),
        )
        is_accepted = F.col("ambiguous_ids") == 0
        return totals.withColumns(
            {
                "accepted": is_accepted,
                "rows_updated": F.when(is_accepted, F.col("matches")).otherwise(0),
                "rows_inserted": F.when(
                    is_accepted, F.col("source_rows") - F.col("matches")
                ).otherwise(0),
            }
        ).drop("matches")

    def change_feed(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Return one row per change, with its ``action`` (insert, update or unchanged) and the old and new values."""
        new_values = F.struct(*self.updated)
        changes = changes.select(self.order, self.key, *self.updated)
        # Target rows get a null order value, and nulls sort first, so they come first in each key's history.
        initial_rows = self.lookup(target.select(self.key, *self.updated), changes)
        history = changes.filter(self._has_key).unionByName(
            initial_rows, allowMissingColumns=True
        )
        lagged = with_previous_row(
            history, [self.key], [self.order], self.updated
        ).filter(F.col(self.order).isNotNull())
        previous = F.col("previous")
        action = (
            F.when(previous.isNull(), "insert")
            .when(previous == new_values, "unchanged")
            .otherwise("update")
        )
        return lagged.unionByName(
            changes.filter(~self._has_key), allowMissingColumns=True
        ).select(
            self.order,
            self.key,
            action.alias("action"),
            *[previous[name].alias(f"old_{name}") for name in self.updated],
            *[F.col(name).alias(f"new_{name}") for name in self.updated],
        )

    def transitions(
        self, target: DataFrame, changes: DataFrame, column: str
    ) -> DataFrame:
        """Return an ``inserted`` flag and the ``before`` and ``after`` values of `column` for each affected row."""
        after = self.net(
            changes.select(self.order, self.key, *self.updated)
        ).withColumn("after", F.col(column))
        before = target.select(
            self.key, F.col(column).alias("before"), F.lit(True).alias("known")
        )
        affected = after.filter(self._has_key).join(before, self.key, "left")
        affected = affected.unionByName(
            after.filter(~self._has_key), allowMissingColumns=True
        )
        return affected.select(
            F.col("known").isNull().alias("inserted"), "before", "after"
        )

    @property
    def _has_key(self) -> Column:
        return F.col(self.key).isNotNull()

    def _folded(self, changes: DataFrame) -> DataFrame:
        insert_only_cols = [
            name for name in changes.columns if name not in (self.key, *self.updated)
        ]
        first = F.min_by(F.struct(*insert_only_cols), self.order).alias("first")
        last = F.max_by(F.struct(*self.updated), self.order).alias("last")
        return (
            changes.filter(self._has_key)
            .groupBy(self.key)
            .agg(first, last)
            .select(self.key, "first.*", "last.*")
        )

    def _with_keyless(self, merged: DataFrame, source: DataFrame) -> DataFrame:
        """Append null-key source rows. They bypass the join because they can't match and would skew one partition."""
        return merged.unionByName(source.filter(~self._has_key).select(merged.columns))

    def _joined(self, target: DataFrame, source: DataFrame, how: str) -> DataFrame:
        old = target.withColumn("_present", F.lit(True)).alias("old")
        new = source.withColumn("_present", F.lit(True)).alias("new")

        def merge_column(name: str) -> Column:
            preferred, fallback = (
                ("new", "old") if name in self.updated else ("old", "new")
            )
            return F.when(
                F.col(f"{preferred}._present"), F.col(f"{preferred}.{name}")
            ).otherwise(F.col(f"{fallback}.{name}"))

        value_cols = [
            merge_column(name).alias(name)
            for name in target.columns
            if name != self.key
        ]
        return (
            old.join(new, self.key, how)
            .select(self.key, *value_cols)
            .select(target.columns)
        )


EVENT_MERGE = MergeSpec()
