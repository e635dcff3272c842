"""Predict an event's type from its title, using naive Bayes implemented with aggregations and joins.

Rows are hashed into folds. Each fold's model uses the counts from all other folds, so one aggregation covers every
fold and no row is scored by a model trained on its label. Each word's type distribution is smoothed towards the
class prior (the m-estimate of Cestnik, 1990). A word then contributes only to types it co-occurs with, so only those
(word, type) pairs are stored and joined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.text import strip_to_null, words
from civiclake.operators.skew import join_lookup, hash_bucket
from civiclake.runtime import materialize
from civiclake.schema import KEY


def suggest_types(
    records: DataFrame, num_folds: int = 5, smoothing: float = 30
) -> DataFrame:
    """Return each record's ``given_type``, out-of-fold ``predicted_type`` and prediction ``confidence``.

    `smoothing` is the number of occurrences at which a word's own type distribution has the same weight as the prior.
    """
    examples_df = materialize(
        records.select(
            "row_no",
            KEY,
            strip_to_null("event_type").alias("type"),
            F.array_distinct(words("title")).alias("words"),
            hash_bucket(num_folds, "row_no").alias("fold"),
        )
    )
    tokens_df = examples_df.select(
        "row_no", "fold", "type", F.explode("words").alias("word")
    )
    type_counts_df = materialize(
        _count_out_of_fold(examples_df, ["type"], num_folds, "rows")
    )
    most_frequent_type = F.max(F.struct(F.log("rows").alias("score"), "type"))
    # Small enough to broadcast: one row per fold.
    fold_stats_df = F.broadcast(
        type_counts_df.groupBy("fold").agg(
            F.sum("rows").alias("all_rows"), most_frequent_type.alias("commonest")
        )
    )

    word_counts_df = materialize(
        _count_out_of_fold(tokens_df, ["word", "type"], num_folds, "uses")
    )
    log_weight = F.log1p(
        F.col("uses") / (smoothing * F.col("rows") / F.col("all_rows"))
    ).alias("evidence")
    counts_with_priors_df = join_lookup(
        word_counts_df, type_counts_df.join(fold_stats_df, "fold"), ["fold", "type"]
    )
    word_weights_df = materialize(
        counts_with_priors_df.select("fold", "word", "type", "rows", log_weight)
    )
    scores_df = (
        join_lookup(tokens_df.drop("type"), word_weights_df, ["fold", "word"], "left")
        .groupBy("row_no", "type", "rows")
        .agg((F.log("rows") + F.sum("evidence")).alias("score"))
        .withColumn(
            "behind", F.col("score") - F.max("score").over(Window.partitionBy("row_no"))
        )
        .groupBy("row_no")
        .agg(
            F.max(F.struct("score", "type")).alias("best"),
            F.sum(F.exp("behind")).alias("odds"),
            F.sum("rows").alias("rows_with_evidence"),
        )
    )
    # Types with no matching words are scored by their prior count alone, so only the most frequent is a candidate.
    prediction = F.greatest("best", "commonest")
    # Compute odds relative to the top score to avoid overflowing a double on long titles.
    matched_odds = F.coalesce(
        F.col("odds") * F.exp(F.col("best.score") - prediction["score"]), F.lit(0.0)
    )
    unmatched_odds = (
        F.col("all_rows") - F.coalesce("rows_with_evidence", F.lit(0))
    ) * F.exp(-prediction["score"])
    posterior = 1 / (matched_odds + unmatched_odds)
    return (
        examples_df.join(scores_df, "row_no", "left")
        .join(fold_stats_df, "fold", "left")
        .select(
            "row_no",
            KEY,
            F.col("type").alias("given_type"),
            prediction["type"].alias("predicted_type"),
            F.when(posterior > 1, 1.0).otherwise(posterior).alias("confidence"),
        )
    )


def _count_out_of_fold(
    df: DataFrame, key_cols: Sequence[str], num_folds: int, count_col: str
) -> DataFrame:
    """For each ``fold`` and key, count the labelled rows outside that fold."""
    fold_counts = [
        F.struct(
            F.lit(fold).alias("fold"),
            F.count_if(F.col("fold") != fold).alias(count_col),
        )
        for fold in range(num_folds)
    ]
    counts_df = (
        df.filter(F.col("type").isNotNull())
        .groupBy(*key_cols)
        .agg(F.array(fold_counts).alias("counts"))
    )
    return counts_df.select(*key_cols, F.inline("counts")).filter(F.col(count_col) > 0)
