"""Answer questions about an organiser, event type or city by aggregating all matching events, not just the top hits."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import words
from civiclake.operators.skew import join_lookup
from civiclake.runtime import materialize

NAMED_FIELDS = ("entity", "event_type", "city")


def answer_by_fields(
    questions: DataFrame, events: DataFrame, fields: Sequence[str] = NAMED_FIELDS
) -> DataFrame:
    """Return the field values each question mentions, with the count and date range of events matching all of them.

    Values are tokenized before matching, so case, punctuation and whitespace are ignored. The longest mention of each
    field is used, with ties broken by earliest position. Questions without mentions are omitted. Events are
    pre-aggregated per combination of values, so questions are never joined to individual events.
    """
    normalized_cols = [
        F.nullif(F.array_join(words(field), " "), F.lit("")).alias(field)
        for field in fields
    ]
    raw_stats = events.groupBy(*fields).agg(
        *_event_aggregates(F.lit(1), "start_date", "end_date")
    )
    normalized_stats = materialize(
        raw_stats.groupBy(*normalized_cols).agg(*_event_aggregates())
    )

    grouping_sets = [
        F.struct(
            F.array(
                [
                    F.when(F.lit(included), F.col(field))
                    for field, included in zip(fields, mask)
                ]
            ).alias("names"),
            F.lit(sum(mask)).alias("size"),
        )
        for mask in product([True, False], repeat=len(fields))
    ]
    combinations = normalized_stats.select("*", F.inline(F.array(grouping_sets)))
    totals = (
        combinations.filter(F.size(F.array_compact("names")) == F.col("size"))
        .groupBy("names")
        .agg(*_event_aggregates())
    )

    mentions = materialize(
        _find_mentions(questions, normalized_stats, fields).withColumn(
            "names", F.array(*fields)
        )
    )
    return (
        join_lookup(mentions, totals, ["names"], "left")
        .drop("names")
        .fillna(0, ["event_count"])
    )


def _event_aggregates(
    count_col: Column | str = "event_count",
    start_col: str = "first_start",
    end_col: str = "last_end",
) -> list[Column]:
    return [
        F.sum(count_col).alias("event_count"),
        F.min(start_col).alias("first_start"),
        F.max(end_col).alias("last_end"),
    ]


def _find_mentions(
    questions: DataFrame, field_values: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Match each question's word n-grams against known names, using only the n-gram lengths that occur in the names."""
    known_names = materialize(
        field_values.unpivot([], list(fields), "field", "name").dropna().distinct()
    )
    # Safe to collect: n distinct name lengths require at least n * n / 2 words in total, so n stays small.
    ngram_lengths = [
        length
        for (length,) in known_names.select(F.size(F.split("name", " ")))
        .distinct()
        .collect()
    ]
    tokenized = questions.select("question_id", words("question").alias("words"))
    tokenized = tokenized.withColumn(
        "length", F.explode(F.lit(ngram_lengths or [1]))
    ).filter(F.col("length") <= F.size("words"))
    ngrams = tokenized.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    )
    ngrams = ngrams.withColumn(
        "name", F.array_join(F.slice("words", "start", "length"), " ")
    ).drop("words")
    match_priority = F.struct("length", -F.col("start"), "name")
    best_matches = [
        F.max(F.when(F.col("field") == field, match_priority))["name"].alias(field)
        for field in fields
    ]
    return (
        join_lookup(ngrams, known_names, ["name"])
        .groupBy("question_id")
        .agg(*best_matches)
    )
