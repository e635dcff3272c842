"""Queries that train models or run pretrained ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.learning import event_type, reranker
from civiclake.learning.word_vectors import train as learn_word_vectors
from civiclake.queries.search import (
    chunk_documents,
    build_event_searcher,
    load_judged_pairs,
    render_documents,
    word_vectors,
)
from civiclake.runtime import scratch_dir
from civiclake.schema import KEY
from civiclake.search import onnx_models
from civiclake.search.documents import deduplicate_requests
from civiclake.search.embedding import VECTOR_FILE_OPTIONS
from civiclake.sources.inputs import read_table
from civiclake.sources.tables import Table

# Spark session config keys for the pretrained model folders; see `onnx_models`.
SENTENCE_MODEL_SETTING = "spark.civiclake.sentenceModel"
PAIR_MODEL_SETTING = "spark.civiclake.pairModel"


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word embeddings on the event documents, then persist and return them in the ``token_vectors`` format."""
    model_table = Table(spark, scratch_dir(spark, "word-vectors"))
    model_table.overwrite(learn_word_vectors(render_documents(spark, data_dir)))
    return model_table.read()


def train_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a pair model on the relevance judgments, and return every judged pair with a held-out score."""
    scored_pairs = _train_reranker_into(
        Table(spark, scratch_dir(spark, "reranker")), data_dir
    )
    return scored_pairs.select(
        F.col("question_id").alias("log_id"), KEY, "label", "score"
    )


def rerank_with_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a pair model, then rerank each question's six fused candidates and flag the top three."""
    model_table = Table(spark, scratch_dir(spark, "reranker"))
    _train_reranker_into(model_table, data_dir)
    searcher = build_event_searcher(spark, data_dir)
    model = reranker.LearnedPairModel.load(model_table, searcher.embedder)
    ranked_df = searcher.answer(
        read_table(spark, data_dir, "questions"), model, candidates=6, k=6
    )
    return ranked_df.select(
        "question_id",
        "fused_rank",
        "chunk_id",
        "score",
        "rank",
        (F.col("rank") <= 3).alias("kept"),
    )


def predict_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's event type from its title, to impute missing types and detect incorrect ones."""
    return event_type.suggest_types(
        deduplicate_requests(read_table(spark, data_dir, "event_records"))
    )


def embed_with_pretrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return embeddings of all chunks and questions, using the model set in `SENTENCE_MODEL_SETTING`.

    No weights ship with this package. Raises `ValueError` if the config key is not set.
    """
    model_dir = _get_model_folder(spark, SENTENCE_MODEL_SETTING)
    embedder = onnx_models.sentence_model(model_dir)
    chunks = chunk_documents(spark, data_dir).select(
        F.lit("chunk"), "row_no", "pos", "text"
    )
    questions = read_table(spark, data_dir, "questions").select(
        F.lit("question"), "question_id", F.lit(0), "question"
    )
    texts = chunks.union(questions).toDF("kind", "id", "pos", "text")
    embeddings_table = Table(
        spark, scratch_dir(spark, "vectors"), options=VECTOR_FILE_OPTIONS
    )
    embeddings_table.overwrite(
        embedder.embed(texts.withColumn("model", F.lit(model_dir)), "text")
    )
    return embeddings_table.read().drop("text")


def rerank_with_pretrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each question's six fused candidates with the model set in `PAIR_MODEL_SETTING`, keeping the top three.

    No weights ship with this package. Raises `ValueError` if the config key is not set.
    """
    model_dir = _get_model_folder(spark, PAIR_MODEL_SETTING)
    pair_model = onnx_models.pair_model(model_dir)
    hits = build_event_searcher(spark, data_dir).answer(
        read_table(spark, data_dir, "questions"), pair_model
    )
    return hits.select(
        "question_id", "rank", "chunk_id", "score", F.lit(model_dir).alias("model")
    )


def _train_reranker_into(model_table: Table, data_dir: str) -> DataFrame:
    pairs = load_judged_pairs(
        model_table.spark, data_dir, render_documents(model_table.spark, data_dir)
    )
    model, scored_pairs = reranker.train(
        pairs, word_vectors(model_table.spark, data_dir)
    )
    model.save(model_table)
    return scored_pairs


def _get_model_folder(spark: SparkSession, config_key: str) -> str:
    if model_dir := spark.conf.get(config_key, None):
        return model_dir
    raise ValueError(f"set {config_key} to a folder with model.onnx and tokenizer.json")
