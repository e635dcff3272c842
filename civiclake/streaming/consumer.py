"""Shared streaming utilities: a restartable consumer and keyed state with change detection."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civiclake.runtime import materialize, scratch_scope

# Keys are never evicted, so keep state on disk in RocksDB rather than on the heap. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


def start_consumer(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `stream` to `write_batch`.

    With a trigger `interval` the query runs indefinitely; otherwise it stops once all available data is processed.

    On restart, Spark replays the uncommitted batch. `write_batch` receives the same tag and passes it to its
    table writes so that those already committed are skipped. The checkpoint and the tables must therefore always
    be reset together.

    A `stateful` stream emits the aggregate rows updated by each batch. They are materialized first, so that the
    state is updated exactly once however many times `write_batch` reads them.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(
                materialize(batch, spark) if stateful else batch, f"batch.{batch_id}"
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _start_lock, _with_default_conf(
        spark, _STATE_STORE_DEFAULTS if stateful else {}
    ):
        return writer.outputMode("update" if stateful else "append").start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def consume(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    stateful: bool = False,
) -> None:
    """Start a query with `start_consumer` and wait for it to terminate."""
    await_queries(start_consumer(stream, checkpoint, write_batch, interval, stateful))


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that the session has not already set.

    A streaming query copies the session configuration at startup, so they are only needed until then.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``batch_time``. In a stream, `current_timestamp` is the batch timestamp and is stable across replays."""
    return stream.withColumn("batch_time", F.current_timestamp())


def seen_in_earlier_batch() -> Column:
    """Return an aggregate that is true if an updated group was also in an earlier batch. Requires `with_batch_time`."""
    return F.min("batch_time") != F.max("batch_time")


def first_per_key_state(
    stream: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """For each key in a batch, emit the first row seen so far, ordered by `order_by`.

    ``changed`` is true if that row arrived in this batch, and ``replaces`` if it also superseded the key's previous
    first row. Both flags are derived from the state store, without reading the output tables.
    """
    row = F.struct(*[name for name in stream.columns if name not in key], "batch_time")
    state = (
        with_batch_time(stream)
        .groupBy(*key)
        .agg(
            F.min_by(row, order_by).alias("first"),
            seen_in_earlier_batch().alias("known"),
        )
    )
    changed = F.col("first.batch_time") == F.current_timestamp()
    flags = [changed.alias("changed"), (changed & F.col("known")).alias("replaces")]
    return state.select(*key, "first.*", *flags).drop("batch_time")


def first_per_key_changes(
    stream: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Emit only the rows of `first_per_key_state` that became their key's first row in this batch."""
    return first_per_key_state(stream, key, order_by).filter("changed").drop("changed")


def has_replacements(changes: DataFrame) -> bool:
    return not changes.filter("replaces").isEmpty()
