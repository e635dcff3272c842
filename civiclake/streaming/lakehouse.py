"""Streaming updates to the bronze, silver and gold tables that tolerate out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators import gold, silver
from civiclake.operators.merge import EVENT_MERGE
from civiclake.operators.messages import accepted_events
from civiclake.runtime import materialize
from civiclake.schema import (
    EVENT_SCHEMA,
    KEY,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    UPDATABLE_FIELDS,
)
from civiclake.sources.tables import Table
from civiclake.streaming.consumer import (
    has_replacements,
    consume,
    first_per_key_changes,
    start_consumer,
    await_queries,
)


class SilverStream:
    """Appends accepted messages to ``bronze`` and deduplicates them into ``silver`` by lowest offset per request."""

    def __init__(self, spark: SparkSession, out: str):
        self.out = out
        self.bronze = Table(
            spark, f"{out}/bronze", schema=f"msg_offset bigint, {EVENT_SCHEMA}"
        )
        self.silver = Table(
            spark,
            f"{out}/silver",
            key=[KEY],
            schema=f"msg_offset bigint, {SILVER_SCHEMA}",
        )

    def run(self, messages: DataFrame, interval: str | None = None) -> None:
        """Run two streaming queries: topic to bronze, and bronze to silver."""
        bronze_query = start_consumer(
            accepted_events(messages),
            f"{self.out}/checkpoint/bronze",
            self.bronze.append,
            interval,
        )
        if not interval:
            await_queries(bronze_query)
        changes = first_per_key_changes(
            self.bronze.stream_appends(), [KEY], "msg_offset"
        )
        await_queries(
            bronze_query,
            start_consumer(
                changes,
                f"{self.out}/checkpoint/silver",
                self._store,
                interval,
                stateful=True,
            ),
        )

    def _store(self, changes: DataFrame, tag: str) -> None:
        write = self.silver.upsert if has_replacements(changes) else self.silver.append
        write(silver.clean_records(changes.drop("replaces")), tag)


class GoldStream:
    """Maintains the gold counts. Each request is counted once, using its accepted message with the lowest offset."""

    def __init__(self, spark: SparkSession, out: str):
        self.checkpoint = f"{out}/checkpoint"
        self.gold = gold.GoldTables(spark, f"{out}/gold")
        self._counted = Table(spark, f"{out}/counted", key=[KEY])

    def run(self, messages: DataFrame, interval: str | None = None) -> None:
        events = accepted_events(messages).select(
            "msg_offset", KEY, *gold.SUMMARIES.values()
        )
        consume(
            first_per_key_changes(events, [KEY], "msg_offset"),
            self.checkpoint,
            self._store,
            interval,
            stateful=True,
        )

    def _store(self, changes: DataFrame, tag: str) -> None:
        """Adjust the gold counts. ``_counted`` is read only to retract superseded rows, and is written last."""
        if has_replacements(changes):
            superseded = EVENT_MERGE.lookup(
                self._counted.read(), changes.filter("replaces")
            )
            self.gold.adjust(changes, superseded, tag)
            self._counted.upsert(changes.drop("replaces"), tag)
        else:
            self.gold.adjust(changes, None, tag)
            self._counted.append(changes.drop("replaces"), tag)


class UpsertStream:
    """Upserts a stream of change requests into ``silver``, with the same result as exactly-once, in-order delivery.

    Each row tracks ``first_update_no``, the change that inserted it, and ``last_update_no``, the change that set its
    venue and city. Both are null for rows from the initial load. This allows changes to be applied in any order.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.checkpoint = f"{out}/checkpoint"
        self.silver = Table(
            spark,
            f"{out}/silver",
            key=[KEY],
            schema=f"{SILVER_SCHEMA}, first_update_no bigint, last_update_no bigint",
        )

    def start_from(self, initial_rows: DataFrame) -> None:
        """Perform the initial load. This is a no-op if the table already exists, such as after a restart."""
        if not self.silver.exists():
            self.silver.overwrite(initial_rows.select(*SILVER_COLUMNS))

    def run(self, changes: DataFrame, interval: str | None = None) -> None:
        update_no = F.col(EVENT_MERGE.order)
        updates = silver.with_dates(changes).select(
            *SILVER_COLUMNS,
            update_no.alias("first_update_no"),
            update_no.alias("last_update_no"),
        )
        consume(updates, self.checkpoint, self._store, interval)

    def _store(self, batch: DataFrame, tag: str) -> None:
        existing = self.silver.read()
        has_key = F.col(KEY).isNotNull()
        updatable_columns = [*UPDATABLE_FIELDS, "last_update_no"]
        insert_only_columns = [
            name for name in existing.columns if name not in (KEY, *updatable_columns)
        ]
        # min_by and max_by skip null ordering values. Wrapping them in a struct makes nulls sort first instead.
        merged = (
            EVENT_MERGE.lookup(existing, materialize(batch.select(KEY)))
            .unionByName(batch.filter(has_key))
            .groupBy(KEY)
            .agg(
                F.min_by(
                    F.struct(*insert_only_columns), F.struct("first_update_no")
                ).alias("original"),
                F.max_by(
                    F.struct(*updatable_columns), F.struct("last_update_no")
                ).alias("latest"),
            )
            .select(KEY, "original.*", "latest.*")
        )
        null_key_rows = batch.filter(~has_key).dropDuplicates(["last_update_no"])
        new_null_key_rows = null_key_rows.join(
            existing.filter(~has_key), "last_update_no", "left_anti"
        )
        self.silver.upsert(merged.unionByName(new_null_key_rows), tag)
