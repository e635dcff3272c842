"""Incremental data quality checks over the full history of the event topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.json_text import encode_object
from civiclake.operators.merge import EVENT_MERGE
from civiclake.operators.messages import accepted_events, decode
from civiclake.operators.quality import (
    CHECKS,
    EVENT_QUALITY,
    ROW_CHECKS,
    QualityRules,
    check_results,
)
from civiclake.operators.ranking import top_k_per_group
from civiclake.runtime import materialize
from civiclake.schema import FIELDS, KEY
from civiclake.sources.tables import Table
from civiclake.streaming.consumer import (
    has_replacements,
    consume,
    first_per_key_state,
    seen_in_earlier_batch,
    with_batch_time,
)

_CITY_OBSERVATION_COLUMNS = (KEY, "city", "msg_offset")


class QualityStream:
    """Maintains the results of the six quality checks over the distinct rows of all well-formed messages.

    The state holds a hash of each distinct row and the minimum and maximum city of each request. A batch updates
    the stored counters only for entries that are new to the state.
    """

    def __init__(
        self, spark: SparkSession, out: str, rules: QualityRules = EVENT_QUALITY
    ):
        self.checkpoint = f"{out}/checkpoint"
        self.rules = rules
        self._counters = ("rows_checked", *CHECKS)
        self._report = Table(
            spark,
            f"{out}/report",
            schema=", ".join(f"{name} bigint" for name in self._counters),
        )
        self._inconsistent = Table(
            spark, f"{out}/inconsistent_requests", key=[KEY], schema=f"{KEY} string"
        )

    def run(self, messages: DataFrame, interval: str | None = None) -> None:
        rows = self.rules.with_row_violations(decode(messages).filter("well_formed"))
        # Emit each row twice, to group once by row hash and once by request key.
        exploded = with_batch_time(rows).withColumn(
            "is_row", F.explode(F.lit([True, False]))
        )
        state_key = F.when(
            F.col("is_row"), F.sha2(encode_object(FIELDS), 256)
        ).otherwise(F.col(KEY))
        consistency_value = F.when(~F.col("is_row"), F.col(self.rules.same_per_request))
        state = exploded.groupBy("is_row", state_key.alias("subject")).agg(
            (~seen_in_earlier_batch()).alias("new"),
            (F.min(consistency_value) != F.max(consistency_value)).alias(
                "several_values"
            ),
            *[F.max(name).alias(name) for name in ROW_CHECKS],
        )
        consume(state, self.checkpoint, self._store, interval, stateful=True)

    def report(self) -> DataFrame:
        return check_results(self._summed(self._report.read())).drop("all_passed")

    def _summed(self, counters: DataFrame) -> DataFrame:
        return counters.agg(
            *[F.sum(name).alias(name) for name in self._counters]
        ).fillna(0)

    def _store(self, state_updates: DataFrame, tag: str) -> None:
        is_row = F.col("is_row")
        # The number of uniqueness violations is distinct rows minus distinct requests.
        deltas = state_updates.filter("new").select(
            is_row.cast("int").alias("rows_checked"),
            F.when(is_row, 1).otherwise(-1).alias("uniqueness"),
            *[F.when(is_row, F.col(name)).alias(name) for name in ROW_CHECKS],
        )
        inconsistent = state_updates.filter(
            "several_values AND subject IS NOT NULL"
        ).select(F.col("subject").alias(KEY))
        new_conflicts = inconsistent.join(self._inconsistent.read(), KEY, "left_anti")
        counters = self._report.read().unionByName(deltas, allowMissingColumns=True)
        counters = counters.unionByName(
            new_conflicts.select(F.lit(1).alias("consistency")),
            allowMissingColumns=True,
        )
        self._report.overwrite(self._summed(counters), tag)
        self._inconsistent.upsert(new_conflicts, tag)


class ConsistencyAlertStream:
    """Writes an alert as soon as a request's accepted messages have conflicting cities, and keeps it up to date.

    The state holds the first message per request and per (request, city) pair. This fully describes a request with
    a single city, so a batch needs table lookups only for the few requests with conflicts.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.checkpoint = f"{out}/checkpoint"
        observation_schema = f"{KEY} string, city string, msg_offset bigint"
        self._contested = Table(
            spark, f"{out}/contested", key=[KEY], schema=observation_schema
        )
        self._firsts = Table(spark, f"{out}/firsts", schema=observation_schema)
        self.alerts = Table(
            spark,
            f"{out}/alerts",
            key=[KEY],
            schema=f"{KEY} string, first_offset bigint, first_city string, "
            "conflict_offset bigint, conflict_city string, cities bigint",
        )

    def run(self, messages: DataFrame, interval: str | None = None) -> None:
        events = (
            accepted_events(messages)
            .select(*_CITY_OBSERVATION_COLUMNS)
            .withColumn("per_city", F.explode(F.lit([True, False])))
        )
        scoped_events = events.withColumn(
            "scope", F.when(F.col("per_city"), F.col("city"))
        )
        state = first_per_key_state(scoped_events, [KEY, "scope"], "msg_offset")
        consume(state, self.checkpoint, self._store, interval, stateful=True)

    def _store(self, state_updates: DataFrame, tag: str) -> None:
        requests = state_updates.filter("NOT per_city")
        observations = state_updates.select(*_CITY_OBSERVATION_COLUMNS).unionByName(
            EVENT_MERGE.lookup(self._contested.read(), requests)
        )
        if has_replacements(requests):
            # A late message replaced a request's first message in the state, so recover the old one from the table.
            observations = observations.unionByName(
                EVENT_MERGE.lookup(self._firsts.read(), requests.filter("replaces"))
            )
        first_per_city = observations.groupBy(KEY, "city").agg(
            F.min("msg_offset").alias("msg_offset")
        )
        city_counts = (
            first_per_city.groupBy(KEY)
            .agg(F.count("msg_offset").alias("cities"))
            .filter("cities > 1")
        )
        conflicts = materialize(first_per_city.join(city_counts, KEY))
        self.alerts.upsert(_build_alerts(conflicts), tag)
        self._contested.upsert(conflicts.select(*_CITY_OBSERVATION_COLUMNS), tag)
        self._firsts.append(
            requests.filter("changed").select(*_CITY_OBSERVATION_COLUMNS), tag
        )


def _build_alerts(conflicts: DataFrame) -> DataFrame:
    earliest_two = top_k_per_group(conflicts, [KEY], ["msg_offset"], 2)
    return earliest_two.groupBy(KEY, "cities").agg(
        F.min("msg_offset").alias("first_offset"),
        F.min_by("city", "rank").alias("first_city"),
        F.max("msg_offset").alias("conflict_offset"),
        F.max_by("city", "rank").alias("conflict_city"),
    )
