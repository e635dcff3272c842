"""Document, indexing and search queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.text import HYPHENATED_WORD_PATTERN, snippet
from civiclake.operators.skew import lookup_join
from civiclake.plans.quality_gate import QualityGate
from civiclake.plans.search import SearchJob
from civiclake.queries.lakehouse import silver_rows
from civiclake.runtime import materialize, run_concurrently, scratch_dir
from civiclake.schema import KEY
from civiclake.search import answers, documents, evaluation
from civiclake.search.approximate import ApproximateIndex, similar_documents
from civiclake.search.arrays import packed
from civiclake.search.cells import fit_cells
from civiclake.search.documents import CHUNK_KEY
from civiclake.search.embedding import VECTOR_FILE_OPTIONS, WordVectorEmbedder
from civiclake.search.fields import answer_by_fields
from civiclake.search.index import Searcher, SearchIndex
from civiclake.search.keyword import build_indexed_searcher, build_keyword_searcher
from civiclake.search.lookup import answer_by_id
from civiclake.search.rerank import WordOverlapModel, rerank
from civiclake.search.vector import find_nearest_chunks
from civiclake.sources.inputs import read_table
from civiclake.sources.tables import Table

_HIT_COLUMNS = ("question_id", "rank", "chunk_id", "score")


def word_vectors(spark: SparkSession, data_dir: str) -> WordVectorEmbedder:
    return WordVectorEmbedder(read_table(spark, data_dir, "token_vectors"))


def load_judged_pairs(
    spark: SparkSession, data_dir: str, documents_df: DataFrame
) -> DataFrame:
    return evaluation.build_judged_pairs(
        read_table(spark, data_dir, "judgments"),
        _read_logged_questions(spark, data_dir),
        documents_df,
    )


def _read_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_records")


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def _read_logged_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_logged_questions(read_table(spark, data_dir, "question_log"))


def build_event_searcher(spark: SparkSession, data_dir: str) -> Searcher:
    return Searcher.for_one_use(
        _read_event_records(spark, data_dir), word_vectors(spark, data_dir)
    )


def search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search job end to end and return the top three stored hits per question, with text snippets."""
    job = SearchJob(spark, scratch_dir(spark, "search"), word_vectors(spark, data_dir))
    job.run(_read_event_records(spark, data_dir), _read_questions(spark, data_dir))
    return job.hits.read().select(*_HIT_COLUMNS, snippet("text").alias("snippet"))


def search_published_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the deliveries that pass the quality gate and return each hit with its source delivery and row."""
    output_dir = scratch_dir(spark, "search")
    gate = QualityGate(spark, f"{output_dir}/quality")
    job = SearchJob(spark, f"{output_dir}/search", word_vectors(spark, data_dir))
    gate.run_each(_read_event_records(spark, data_dir))
    job.run(gate.production.read(), _read_questions(spark, data_dir))
    hits_with_source_df = lookup_join(
        job.hits.read(),
        gate.production.read().select("row_no", "delivery_id"),
        ["row_no"],
    )
    return hits_with_source_df.select(*_HIT_COLUMNS, "text", "delivery_id", "row_no")


def render_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each request's first record as an Arabic document."""
    return documents.build_event_documents(_read_event_records(spark, data_dir))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into overlapping two-sentence chunks."""
    return documents.build_event_chunks(render_documents(spark, data_dir)).select(
        *CHUNK_KEY, "chunk_id", "text"
    )


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each chunk's embedding to the vector table and return the stored embeddings."""
    vector_table = Table(
        spark, scratch_dir(spark, "vectors"), options=VECTOR_FILE_OPTIONS
    )
    vector_table.overwrite(
        word_vectors(spark, data_dir).embed(chunk_documents(spark, data_dir), "text")
    )
    return vector_table.read().drop("text")


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six chunks per question using exact nearest-neighbour search."""
    embedder = word_vectors(spark, data_dir)
    embeddings_df = embedder.embed(chunk_documents(spark, data_dir), "text").drop(
        "text"
    )
    hits_df = find_nearest_chunks(
        embedder.embed(_read_questions(spark, data_dir), "question"), embeddings_df
    )
    return hits_df.select(*_HIT_COLUMNS).withColumnRenamed("score", "similarity")


def bm25_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms in the stored BM25 index with their counts and IDF weights."""
    return build_keyword_searcher(chunk_documents(spark, data_dir)).weighted_terms


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six chunks per question by BM25 score. Punctuation stays attached to tokens."""
    return (
        build_keyword_searcher(chunk_documents(spark, data_dir))
        .search(_read_questions(spark, data_dir))
        .select(*_HIT_COLUMNS)
    )


def bm25_search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run BM25 search on tokens without punctuation, so that a word or ID before a question mark still matches."""
    keyword_searcher = build_keyword_searcher(
        chunk_documents(spark, data_dir), HYPHENATED_WORD_PATTERN
    )
    return keyword_searcher.search(_read_questions(spark, data_dir)).select(
        *_HIT_COLUMNS
    )


def search_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six passages from the ``documents`` table for each ``benchmark`` text, by BM25 score."""
    corpus_df = read_table(spark, data_dir, "documents", spread=True).select(
        F.col("doc_id").alias("row_no"), "text"
    )
    questions_df = (
        read_table(spark, data_dir, "benchmark")
        .select("item_id", "text")
        .toDF("question_id", "question")
    )
    hits_df = build_indexed_searcher(documents.chunk(corpus_df)).search(questions_df)
    return hits_df.select(
        F.col("question_id").alias("item_id"),
        "rank",
        F.col("row_no").alias("doc_id"),
        "pos",
        "score",
    )


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each question's vector and keyword hits using reciprocal rank fusion."""
    fused_df = build_event_searcher(spark, data_dir).hybrid(
        _read_questions(spark, data_dir)
    )
    return fused_df.select(*_HIT_COLUMNS, "vector_rank", "bm25_rank")


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an LLM prompt for each question, using its final hits as context."""
    questions_df = _read_questions(spark, data_dir)
    return answers.prompts(
        questions_df, build_event_searcher(spark, data_dir).answer(questions_df)
    )


def retrieval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similarity metrics for each question's final hits and whether they meet the quality threshold."""
    questions_df = _read_questions(spark, data_dir)
    return answers.metrics(
        questions_df, build_event_searcher(spark, data_dir).answer(questions_df)
    )


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each logged question's judged documents by word overlap and return the top three."""
    reranked_df = rerank(
        load_judged_pairs(spark, data_dir, render_documents(spark, data_dir)),
        WordOverlapModel(),
        ["row_no"],
    )
    return reranked_df.select(
        F.col("question_id").alias("log_id"), "rank", KEY, "score"
    )


def ranking_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate word overlap, vector similarity and BM25 rankings against the relevance judgments."""
    documents_df = materialize(render_documents(spark, data_dir))
    pairs_df, keyword_searcher, embedder = run_concurrently(
        spark,
        lambda: materialize(load_judged_pairs(spark, data_dir, documents_df)),
        lambda: build_keyword_searcher(documents.chunk(documents_df.drop(KEY))),
        lambda: word_vectors(spark, data_dir),
    )
    return evaluation.compute_ranking_metrics(
        evaluation.compute_method_scores(pairs_df, keyword_searcher, embedder)
    )


def unknown_question_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words in logged questions that are out of vocabulary for the embedding model."""
    vocabulary_df = read_table(spark, data_dir, "token_vectors")
    return evaluation.find_unknown_words(
        _read_logged_questions(spark, data_dir),
        render_documents(spark, data_dir),
        vocabulary_df,
    )


def answer_id_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the document for each request ID mentioned in a logged question."""
    answers_df = answer_by_id(
        _read_logged_questions(spark, data_dir), _read_event_records(spark, data_dir)
    )
    return answers_df.withColumnRenamed("question_id", "log_id")


def answer_field_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching event count and date range for logged questions that mention an organiser, type or city."""
    answers_df = answer_by_fields(
        _read_logged_questions(spark, data_dir), silver_rows(spark, data_dir)
    )
    return answers_df.withColumnRenamed("question_id", "log_id")


def search_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the events, apply the event updates to the index, and return the added, changed and removed chunks."""
    index = SearchIndex(
        spark, scratch_dir(spark, "index"), word_vectors(spark, data_dir)
    )
    index.rebuild(_read_event_records(spark, data_dir))
    return index.refresh(
        read_table(spark, data_dir, "event_updates"), tag="event_updates"
    )


def ann_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six chunks per logged question using approximate nearest-neighbour search."""
    embedder = word_vectors(spark, data_dir)
    index = ApproximateIndex(spark, scratch_dir(spark, "cells"))
    # Materialize the records between index build passes, as they are a tenth of the size of their embeddings.
    documents_df = documents.render(
        materialize(
            documents.deduplicate_requests(_read_event_records(spark, data_dir))
        )
    )
    embeddings_df = embedder.embed(
        documents.build_event_chunks(documents_df), "text"
    ).select(*CHUNK_KEY, "embedding")
    index.rebuild(packed(embeddings_df, store=False))
    hits_df = index.search(
        packed(
            embedder.embed(_read_logged_questions(spark, data_dir), "question").drop(
                "question"
            )
        )
    )
    return hits_df.select(
        F.col("question_id").alias("log_id"), "rank", *CHUNK_KEY, "similarity"
    )


def similar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's six approximate nearest neighbours, excluding the event itself."""
    embeddings_df = word_vectors(spark, data_dir).embed(
        render_documents(spark, data_dir), "text"
    )
    return similar_documents(embeddings_df, scratch_dir(spark, "cells"))


def cluster_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group chunk embeddings into 64 clusters, write the centroids and assignments, and return the assignments."""
    embeddings_df = word_vectors(spark, data_dir).embed(
        chunk_documents(spark, data_dir), "text"
    )
    packed_vectors = packed(embeddings_df.select(*CHUNK_KEY, "embedding"))
    cluster_model = fit_cells(packed_vectors, 64)
    output_dir = scratch_dir(spark, "cells")
    Table(spark, f"{output_dir}/centres").overwrite(cluster_model.centre_table(spark))
    assignments_table = Table(spark, f"{output_dir}/members")
    assignments_table.overwrite(cluster_model.assign(packed_vectors).drop("embedding"))
    return assignments_table.read()
