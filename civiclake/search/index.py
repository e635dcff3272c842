"""Persistent event search index and hybrid search."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.text import NON_WHITESPACE_PATTERN
from civiclake.functions.vectors import cosine
from civiclake.operators.merge import EVENT_MERGE
from civiclake.operators.skew import lookup_join, bloom_filter_condition
from civiclake.runtime import materialize, run_concurrently
from civiclake.schema import FIELDS, KEY
from civiclake.search import keyword
from civiclake.search.arrays import sort_within_blocks
from civiclake.search.documents import (
    CHUNK_KEY,
    build_event_documents,
    deduplicate_requests,
    build_event_chunks,
    render,
)
from civiclake.search.embedding import VECTOR_FILE_OPTIONS, Embedder
from civiclake.search.fusion import reciprocal_rank_fusion
from civiclake.search.keyword import KeywordSearcher, build_keyword_searcher
from civiclake.search.rerank import PairModel, WordOverlapModel, rerank
from civiclake.search.segments import (
    ADDING,
    FULL,
    REPLACING,
    Segment,
    SegmentStore,
    Snapshot,
)
from civiclake.search.vector import find_nearest_chunks

_VECTOR_COLUMNS = (*CHUNK_KEY, "chunk_id", "embedding")


class SearchIndex:
    """Stores the indexed ``records``, their ``chunks`` with text and term counts, ``vectors``, and keyword tables.

    Each write commits one segment atomically, so readers never see partial changes and an interrupted write is safe
    to retry. A write whose `tag` is already in the index is skipped. Open an index with the same embedder and token
    pattern that were used to build it.

    Writing `postings` costs about as much as a few scans of the chunks, which pays off for frequent searches or large
    batches of questions. Postings are used only if every segment has them, and they do not affect the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        embedder: Embedder,
        token_pattern: str = NON_WHITESPACE_PATTERN,
        postings: bool = True,
    ):
        self.spark = spark
        self.embedder = embedder
        self.token_pattern = token_pattern
        self._postings = postings
        self._segments = SegmentStore(spark, path)

    def snapshot(self) -> Snapshot:
        return self._segments.snapshot()

    def rebuild(self, records: DataFrame) -> None:
        """Rebuild the index from `records`, with one document per request."""
        with self._segments.new(FULL) as segment:
            self._index_all(segment, deduplicate_requests(records))

    def add(self, records: DataFrame, tag: str | None = None) -> None:
        """Append `records` without reading the existing index. Each request must be new and have only one record."""
        if not self._segments.tagged(tag):
            with self._segments.new(ADDING, tag) as segment:
                self._index_all(segment, records)

    def replace(self, records: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert `records`, embedding only added or changed chunks. Expects one record per request.

        Returns the chunk diff: ``request_id``, ``pos``, ``change`` (added, changed or removed) and the new ``text``.
        """
        if existing_segment := self._segments.tagged(tag):
            return existing_segment.read("differences")
        snapshot = self.snapshot()
        with self._segments.new(REPLACING, tag) as segment:
            chunks = self._store_chunks(segment, records)
            existing = snapshot.read("records")
            incoming = segment.read("records")
            old_chunks = materialize(
                self._chunks_of(
                    EVENT_MERGE.lookup(
                        existing.filter(
                            bloom_filter_condition(existing, incoming, KEY)
                        ),
                        incoming,
                    )
                )
            )
            old_chunk_texts = old_chunks.select(
                KEY,
                "pos",
                F.col("row_no").alias("old_row_no"),
                F.col("text").alias("was"),
            )
            new_text, old_text = F.col("text"), F.col("was")
            change_type = (
                F.when(old_text.isNull(), "added")
                .when(new_text.isNull(), "removed")
                .when(new_text != old_text, "changed")
            )
            comparison = (
                chunks.drop("length", "counts")
                .join(old_chunk_texts, [KEY, "pos"], "full")
                .withColumn("change", change_type)
            )
            comparison = materialize(comparison.drop("was"))

            old_vectors = snapshot.read("vectors").select(
                F.col("row_no").alias("old_row_no"), "pos", "embedding"
            )
            unchanged = comparison.filter(F.col("change").isNull())
            old_vectors = old_vectors.filter(
                bloom_filter_condition(old_vectors, unchanged, "old_row_no")
            )
            reused_vectors = unchanged.join(old_vectors, ["old_row_no", "pos"]).select(
                *_VECTOR_COLUMNS
            )
            new_vectors = self.embedder.embed(
                comparison.filter(F.col("change").isin("added", "changed")), "text"
            )
            self._store_search_tables(
                segment,
                chunks,
                new_vectors.select(*_VECTOR_COLUMNS).union(reused_vectors),
                old_chunks,
            )
            segment.write("replaced", old_chunks.select("row_no").distinct())
            differences = comparison.filter(F.col("change").isNotNull()).select(
                KEY, "pos", "change", "text"
            )
            return segment.write("differences", differences)

    def refresh(self, changes: DataFrame, tag: str | None = None) -> DataFrame:
        """Apply change requests to the indexed records using the silver merge rules, then `replace` the affected ones.

        New requests are appended to the corpus order. Changes with a null request id are ignored. A `tag` prevents
        reprocessing only until the index is rebuilt.
        """
        snapshot = self.snapshot()
        records = snapshot.read("records")
        max_row_no = records.agg(F.max("row_no")).first()[0] or 0
        min_change_no = changes.agg(F.min(EVENT_MERGE.order)).first()[0] or 0
        row_no = F.col(EVENT_MERGE.order) - min_change_no + max_row_no + 1
        source = materialize(
            EVENT_MERGE.net(changes.filter(F.col(KEY).isNotNull())).withColumn(
                "row_no", row_no
            )
        )
        upserts = materialize(
            EVENT_MERGE.written_rows(
                records.filter(bloom_filter_condition(records, source, KEY)), source
            )
        )
        return self.replace(upserts, tag and f"{snapshot.segments[0].number}.{tag}")

    def compact(self) -> None:
        """Rewrite the index as one segment without recomputing embeddings."""
        snapshot = self.snapshot()
        with self._segments.new(FULL) as segment:
            chunks = self._store_chunks(segment, snapshot.read("records"))
            self._store_search_tables(segment, chunks, snapshot.read("vectors"))

    def searcher(self) -> "Searcher":
        snapshot = self.snapshot()
        return Searcher(
            snapshot.read("vectors"),
            KeywordSearcher.open(snapshot, self.token_pattern),
            self.embedder,
        )

    def _index_all(self, segment: Segment, records: DataFrame) -> None:
        chunks = self._store_chunks(segment, records)
        self._store_search_tables(segment, chunks, self.embedder.embed(chunks, "text"))

    def _store_chunks(self, segment: Segment, records: DataFrame) -> DataFrame:
        """Write records and chunks with each file sorted by ``row_no``, so selective reads skip most Parquet pages."""
        stored_records = segment.write(
            "records", records.select("row_no", *FIELDS).sortWithinPartitions("row_no")
        )
        return segment.write("chunks", self._chunks_of(stored_records))

    def _chunks_of(self, records: DataFrame) -> DataFrame:
        return keyword.with_term_counts(
            build_event_chunks(render(records)), self.token_pattern
        )

    def _store_search_tables(
        self,
        segment: Segment,
        chunks: DataFrame,
        vectors: DataFrame,
        removed_chunks: DataFrame | None = None,
    ) -> None:
        # Sort by hash so that identical vectors are adjacent and compress well.
        sorted_vectors = sort_within_blocks(
            vectors.select(*_VECTOR_COLUMNS, F.xxhash64("embedding").alias("hash")),
            "hash",
        )
        writes = [
            lambda: segment.write(
                "vectors", sorted_vectors.drop("hash"), VECTOR_FILE_OPTIONS
            ),
            lambda: keyword.write_counts(segment, chunks, removed_chunks),
        ]
        if self._postings:
            writes.append(lambda: keyword.write_postings(segment, chunks))
        run_concurrently(self.spark, *writes)


@dataclass(frozen=True, eq=False)
class Searcher:
    """Searches a point-in-time snapshot of an index. Questions need ``question_id`` and ``question`` columns."""

    vectors: DataFrame
    keywords: KeywordSearcher
    embedder: Embedder

    @classmethod
    def for_one_use(cls, records: DataFrame, embedder: Embedder) -> "Searcher":
        """Create a searcher with no persistent index. Embeddings are computed at query time and never stored."""
        keyword_searcher = build_keyword_searcher(
            build_event_chunks(build_event_documents(records)), keep_text=True
        )
        return cls(
            embedder.embed(keyword_searcher.chunks, "text"), keyword_searcher, embedder
        )

    def hybrid(self, questions: DataFrame, k: int = 6) -> DataFrame:
        """Return the top `k` chunks per question by fusing the top `k` hits from vector search and keyword search."""
        vector_hits, keyword_hits = run_concurrently(
            questions.sparkSession,
            lambda: find_nearest_chunks(
                self.embedder.embed(questions, "question"),
                self.vectors.select(*_VECTOR_COLUMNS),
                k,
            ),
            lambda: self.keywords.search(questions, k),
        )
        return reciprocal_rank_fusion(
            {"vector_rank": vector_hits, "bm25_rank": keyword_hits}, k
        )

    def answer(
        self,
        questions: DataFrame,
        pair_model: PairModel = WordOverlapModel(),
        candidates: int = 6,
        k: int = 3,
    ) -> DataFrame:
        """Rerank the hybrid candidates and return the top `k` hits per question, with ``text`` and ``similarity``."""
        fused_hits = self.hybrid(questions, candidates).select(
            "question_id", *CHUNK_KEY, F.col("rank").alias("fused_rank")
        )
        embedded_questions = self.embedder.embed(
            questions.select("question_id", "question"), "question"
        )
        # Re-embedding the few candidates is cheaper than scanning all vectors again.
        candidate_chunks = lookup_join(
            materialize(fused_hits),
            self.keywords.chunks.select(*CHUNK_KEY, "chunk_id", "text"),
            CHUNK_KEY,
        )
        pairs = (
            self.embedder.embed(candidate_chunks, "text")
            .join(
                embedded_questions.withColumnRenamed("embedding", "meaning"),
                "question_id",
            )
            .withColumn("similarity", cosine("meaning", "embedding"))
            .drop("meaning", "embedding")
        )
        hits = rerank(pairs, pair_model, ["fused_rank"], k)
        return hits.select(
            "question_id",
            "rank",
            *CHUNK_KEY,
            "chunk_id",
            "score",
            "similarity",
            "fused_rank",
            "text",
        )
