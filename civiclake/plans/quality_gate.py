"""Data quality gate that routes an entire export to either production or quarantine."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators import quality
from civiclake.operators.profile import count_duplicates, profile
from civiclake.operators.quality import CHECKS, EVENT_QUALITY, QualityRules
from civiclake.operators.release import with_release_status
from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize, run_concurrently, create_small_df
from civiclake.schema import EVENT_SCHEMA, FIELDS
from civiclake.sources.csv_files import read_csv, write_csv
from civiclake.sources.run_log import RunLog, run_uuid
from civiclake.sources.tables import Table, validate_or_generate_tag

logger = logging.getLogger(__name__)

JOB_NAME = "quality_gate"


@dataclass(frozen=True)
class QualityGateResult:
    """Result of a quality gate run. `checks` and `expectations` map each name to its violation count."""

    passed: bool
    rows: int
    profile: dict[str, int]
    checks: dict[str, int]
    expectations: dict[str, int]

    @property
    def destination(self) -> str:
        return "production" if self.passed else "quarantine"


class QualityGate:
    """Manages the ``production`` table, the ``quarantine`` CSV folder and a run log under one folder.

    A run retried with the same `run_id` is logged only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        run_id: str | None = None,
        rules: QualityRules = EVENT_QUALITY,
        run_log: RunLog | None = None,
    ):
        self.spark = spark
        self.run_id = validate_or_generate_tag(run_id)
        self.rules = rules
        self.production = Table(spark, f"{out}/production")
        self.quarantine_path = f"{out}/quarantine"
        self.releases = Table(spark, f"{out}/releases")
        self.run_log = run_log or RunLog(spark, f"{out}/run_log")

    def run(self, records: DataFrame) -> QualityGateResult:
        """Profile the export, check its distinct rows and route them. A failure leaves production untouched."""
        # Materialize once so that the checked and published rows are identical even if the source changes mid-run.
        counts_df = materialize(count_duplicates(records))
        distinct_df = counts_df.select(*FIELDS)
        profile_rows, metrics = run_concurrently(
            self.spark,
            profile(counts_df).collect,
            quality.measure(distinct_df, rules=self.rules).first,
        )
        result = QualityGateResult(
            passed=metrics.passed,
            rows=metrics.rows_checked,
            profile=dict(profile_rows),
            checks={name: metrics[name] for name in CHECKS},
            expectations={
                f"{expectation.name}({expectation.column})": metrics[column]
                for column, expectation in self.rules.expectation_columns().items()
            },
        )
        self._log(result)
        if result.passed:
            self.production.overwrite(distinct_df)
        else:
            write_csv(distinct_df, self.quarantine_path)
        self.record_runs(
            create_small_df(self.spark, [(result.passed,)], "passed boolean")
        )
        return result

    def stored_rows(self, result: QualityGateResult) -> DataFrame:
        """Read back the rows that `run` wrote to production or quarantine."""
        return (
            self.production.read()
            if result.passed
            else read_csv(self.spark, self.quarantine_path, EVENT_SCHEMA)
        )

    def run_each(self, records: DataFrame, group_col: str = "delivery_id") -> DataFrame:
        """Check and route each delivery independently, overwriting both outputs. Returns per-delivery metrics.

        If the records have a ``row_no``, deduplication keeps the lowest one among a row's duplicates in its delivery.
        """
        if "row_no" in records.columns:
            distinct_df = records.groupBy(group_col, *FIELDS).agg(
                F.min("row_no").alias("row_no")
            )
        else:
            distinct_df = quality.distinct_rows(records, [group_col])
        distinct_df = materialize(distinct_df)
        metrics = materialize(quality.measure(distinct_df, [group_col], self.rules))

        def filter_deliveries(condition: str) -> DataFrame:
            return join_lookup(
                distinct_df,
                metrics.filter(condition).select(group_col),
                [group_col],
                "left_semi",
            )

        run_concurrently(
            self.spark,
            lambda: self.production.overwrite(filter_deliveries("passed")),
            lambda: write_csv(filter_deliveries("NOT passed"), self.quarantine_path),
        )
        self.record_runs(metrics, group_col)
        destination = (
            F.when(F.col("passed"), "production")
            .otherwise("quarantine")
            .alias("destination")
        )
        return metrics.select(
            group_col,
            F.col("rows_checked").alias("distinct_rows"),
            *CHECKS,
            "failed_expectations",
            destination,
        )

    def release(self, group_col: str = "delivery_id") -> DataFrame:
        """After `run_each`, promote valid rows from quarantine to production. The rest stay quarantined with a reason.

        Returns all evaluated rows with their release status. Statuses are persisted first and both outputs are derived
        from them, so an interruption or a rerun neither loses nor duplicates rows.
        """
        tag = f"release.{self.production.generation()}"
        schema = self.production.read().schema
        if not self.releases.has(tag):
            self.releases.overwrite(
                with_release_status(
                    read_csv(self.spark, self.quarantine_path, schema),
                    group_col,
                    self.rules,
                ),
                tag,
            )
        status_df = self.releases.read()
        self.production.append(status_df.filter("released").select(schema.names), tag)
        write_csv(
            status_df.filter("NOT released").select(*schema.names, "held_for"),
            self.quarantine_path,
        )
        return status_df

    def record_runs(self, results: DataFrame, *key_cols: str) -> DataFrame:
        """Log one run per row of `results`, uniquely identified by `key_cols`. Returns the rows with ``run_id``."""
        runs = results.withColumn(
            "run_id", run_uuid(F.lit(self.run_id), *map(F.col, key_cols))
        )
        self.run_log.record(JOB_NAME, runs, self.run_id)
        return runs

    def _log(self, result: QualityGateResult) -> None:
        logger.info("profile: %s", result.profile)
        for name, count in result.checks.items():
            logger.info(
                "%s %s: %d %s",
                "FAIL" if count else "PASS",
                name,
                count,
                self.rules.meaning(name),
            )
        for name, count in result.expectations.items():
            logger.info(
                "%s %s: %d unexpected", "FAIL" if count else "PASS", name, count
            )
        logger.info("%d rows go to %s", result.rows, result.destination)
