"""Evaluate scoring methods against relevance labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import words
from civiclake.functions.vectors import cosine
from civiclake.operators.ranking import top_k_per_group
from civiclake.operators.skew import join_lookup, bloom_filter_condition
from civiclake.runtime import materialize, create_small_df
from civiclake.schema import KEY
from civiclake.search.documents import chunk
from civiclake.search.embedding import Embedder
from civiclake.search.keyword import KeywordSearcher, with_term_counts
from civiclake.search.rerank import word_share

METHODS = ("overlap", "vector", "bm25")


def get_logged_questions(question_log: DataFrame) -> DataFrame:
    """Return the distinct ``question_id`` and ``question`` pairs from the question log."""
    return question_log.select(
        F.col("log_id").alias("question_id"), "question"
    ).distinct()


def find_unknown_words(
    questions: DataFrame, documents: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return out-of-vocabulary question words, with the number of questions and documents containing each.

    Vector search ignores these words, so frequent ones indicate that the model needs training on the event data.
    """

    def compute_doc_frequency(
        df: DataFrame, text_col: str, count_col: str
    ) -> DataFrame:
        return (
            df.select(F.explode(F.array_distinct(words(text_col))).alias("token"))
            .groupBy("token")
            .agg(F.count("*").alias(count_col))
        )

    oov_tokens = compute_doc_frequency(questions, "question", "questions").join(
        vocabulary, "token", "left_anti"
    )
    return oov_tokens.join(
        compute_doc_frequency(documents, "text", "documents"), "token", "left"
    ).fillna(0, ["documents"])


def build_judged_pairs(
    judgments: DataFrame, questions: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return one row per judged question-document pair, with both texts. Unknown questions and documents are dropped.

    ``label`` is 1 if any judgment is relevant, otherwise 0 if any is irrelevant, otherwise null.
    """
    label = F.max(F.when(F.col("relevant").isin(0, 1), F.col("relevant"))).alias(
        "label"
    )
    keyed_judgments = judgments.withColumnRenamed("log_id", "question_id")
    pairs = keyed_judgments.groupBy("question_id", KEY).agg(label)
    with_questions = join_lookup(
        pairs, questions, ["question_id"], keys_from=keyed_judgments
    )
    return join_lookup(
        with_questions,
        documents.filter(bloom_filter_condition(documents, keyed_judgments, KEY)),
        [KEY],
        keys_from=keyed_judgments,
    )


def compute_method_scores(
    pairs: DataFrame, keyword_searcher: KeywordSearcher, embedder: Embedder
) -> DataFrame:
    """Score judged pairs with each of `METHODS`: word overlap, and the maximum cosine and BM25 scores across chunks.

    Materialize `pairs` first, since it is read several times. Only its texts are embedded and have their terms
    counted; `keyword_searcher` provides the corpus-wide statistics.
    """
    questions = pairs.select("question_id", "question").distinct()
    question_features = embedder.embed(questions, "question").select(
        "question_id", F.col("embedding").alias("meaning")
    )
    question_features = question_features.join(
        keyword_searcher.question_weights(questions), "question_id"
    )
    chunk_term_counts = with_term_counts(
        chunk(pairs.select("row_no", "text").distinct()), keyword_searcher.token_pattern
    )
    chunk_features = embedder.embed(chunk_term_counts, "text").drop("text")

    pair_cols = ["question_id", "row_no", "label", "overlap"]
    scored_pairs = join_lookup(
        pairs.withColumn("overlap", word_share()).select(pair_cols),
        question_features,
        ["question_id"],
    )
    return (
        join_lookup(scored_pairs, chunk_features, ["row_no"], keys_from=pairs)
        .groupBy(pair_cols)
        .agg(
            F.max(cosine("meaning", "embedding")).alias("vector"),
            F.max(keyword_searcher.pair_score()).alias("bm25"),
        )
    )


def compute_ranking_metrics(
    scores: DataFrame, methods: Sequence[str] = METHODS, cutoff: int = 3
) -> DataFrame:
    """Compute mean reciprocal rank and recall at `cutoff` per method, over questions with a relevant pair.

    To avoid fully sorting each question's candidates, the rank of the first relevant pair is computed by counting
    the pairs that sort at or before it.
    """
    group_cols = ["method", "question_id"]
    sort_key = F.struct((-F.round("score", 6)).alias("score"), "row_no").alias("place")
    candidates = materialize(
        scores.unpivot(
            ["question_id", "row_no", "label"], list(methods), "method", "score"
        ).select(*group_cols, sort_key, F.col("label").eqNullSafe(1).alias("relevant"))
    )
    relevant_stats = (
        candidates.filter("relevant")
        .groupBy(group_cols)
        .agg(F.min("place").alias("first"), F.count("*").alias("wanted"))
    )
    first_ranks = (
        join_lookup(candidates, relevant_stats, group_cols)
        .groupBy(*group_cols, "wanted")
        .agg(F.count_if(F.col("place") <= F.col("first")).alias("first_rank"))
    )
    relevant_at_cutoff = (
        top_k_per_group(candidates, group_cols, ["place"], cutoff)
        .groupBy(group_cols)
        .agg(F.count_if("relevant").alias("found"))
    )

    def mean_ratio(numerator: Column | int, denominator: str) -> Column:
        return F.avg(numerator / F.col(denominator))

    method_metrics = (
        first_ranks.join(relevant_at_cutoff, group_cols)
        .groupBy("method")
        .agg(
            F.count("*").alias("judged_questions"),
            mean_ratio(1, "first_rank").alias("mrr"),
            mean_ratio(F.col("found"), "wanted").alias(f"recall_at_{cutoff}"),
        )
    )
    all_methods = create_small_df(
        scores.sparkSession, [(name,) for name in methods], "method string"
    )
    return all_methods.join(method_metrics, "method", "left").fillna(
        0, ["judged_questions"]
    )
