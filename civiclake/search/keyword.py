"""Exact keyword search with Okapi BM25 (Robertson and Zaragoza, 2009).

A question's rare terms are looked up in the postings to find candidate chunks, and its common terms are scored only
for those candidates. The result is final if no other chunk could reach the top k on the common terms alone (MaxScore;
Turtle and Flood, 1995). The remaining questions share one full scan of the chunks' term counts.

Each task sorts the postings of its own chunks by term, one block at a time. Indexing therefore neither shuffles nor
spills postings, however frequent a term is, and a term filter skips the non-matching pages of every block.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.text import NON_WHITESPACE_PATTERN, token_counts, tokens
from civiclake.operators.ranking import top_k_per_group
from civiclake.operators.skew import lookup_join, join_lookup
from civiclake.runtime import (
    materialize,
    run_concurrently,
    scratch_dir,
    create_small_df,
)
from civiclake.schema import KEY
from civiclake.search.arrays import sort_within_blocks
from civiclake.search.documents import CHUNK_KEY
from civiclake.search.scan import best_chunks
from civiclake.search.segments import FULL, Segment, SegmentStore, Snapshot

# A term is rare if it occurs in at most this fraction of the chunks, or in at most this many chunks.
RARE_SHARE, RARE_CHUNKS = 1e-4, 100

# If a full scan is needed anyway, fewer questions than this are cheaper to add to it than to look up in the postings.
_MAX_SINGLE_PASS_QUESTIONS = 64

_SCORE_DECIMALS = 9
_TOTALS_SCHEMA = "chunks bigint, tokens bigint, mean_idf double"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. `floor` is the fraction of the mean IDF assigned to terms whose own IDF would be negative."""

    k1: float = 1.5
    b: float = 0.75
    floor: float = 0.25

    def saturation(self, tf, length, mean_length: float):
        """Return the saturated term frequency for a chunk of `length` tokens. Accepts columns or arrays."""
        return (
            tf
            * (self.k1 + 1)
            / (tf + self.k1 * (1 - self.b + self.b * length / mean_length))
        )


def with_term_counts(chunks: DataFrame, token_pattern: str) -> DataFrame:
    """Add each chunk's ``length`` in tokens and its term ``counts``."""
    tokenized = chunks.withColumn("tokens", tokens("text", token_pattern))
    return tokenized.withColumns(
        {"length": F.size("tokens"), "counts": token_counts(F.col("tokens"))}
    ).drop("tokens")


def write_counts(
    segment: Segment, chunks: DataFrame, removed: DataFrame | None = None
) -> None:
    """Write the ``terms`` and ``totals`` tables for chunks with term counts.

    Counts for `removed` chunks are stored as negative deltas, so the cost of a change doesn't grow with the vocabulary.
    """
    signed_chunks = chunks.withColumn("sign", F.lit(1))
    if removed is not None:
        signed_chunks = signed_chunks.unionByName(removed.withColumn("sign", F.lit(-1)))
    spark = segment.spark
    terms, totals = run_concurrently(
        spark,
        lambda: segment.write("terms", _aggregate_term_counts(signed_chunks)),
        lambda: _compute_corpus_totals(signed_chunks),
    )
    mean_idf = _mean_idf(terms, totals[0]) if segment.kind == FULL else None
    segment.write(
        "totals", create_small_df(spark, [(*totals, mean_idf)], _TOTALS_SCHEMA)
    )


def write_postings(segment: Segment, chunks: DataFrame) -> None:
    """Write the ``postings`` table for chunks with term counts."""
    postings = chunks.select(F.explode("counts.term").alias("term"), *CHUNK_KEY).select(
        _term_hash(), *CHUNK_KEY
    )
    segment.write("postings", sort_within_blocks(postings, "term_key"))


@dataclass(frozen=True, eq=False)
class KeywordSearcher:
    """Searches a snapshot of a keyword index. `terms` has each term's ``chunk_count`` and ``occurrences``."""

    chunks: DataFrame
    terms: DataFrame
    chunk_total: int
    token_total: int
    token_pattern: str
    postings: DataFrame | None = None
    mean_idf: float | None = None
    bm25: Bm25 = Bm25()

    @classmethod
    def open(
        cls, index: Snapshot, token_pattern: str, bm25: Bm25 = Bm25()
    ) -> "KeywordSearcher":
        terms = index.read("terms")
        *totals, mean_idf = (
            index.read("totals")
            .agg(*_sum_columns("chunks", "tokens"), F.max("mean_idf"))
            .first()
        )
        if len(index.segments) > 1:
            merged_terms = terms.groupBy("term").agg(
                *_sum_columns("chunk_count", "occurrences")
            )
            terms = merged_terms.filter(F.col("chunk_count") > 0)
            mean_idf = None
        postings = index.read("postings") if index.has("postings") else None
        return cls(
            index.read("chunks"),
            terms,
            *totals,
            token_pattern,
            postings,
            mean_idf,
            bm25
        )

    @cached_property
    def weighted_terms(self) -> DataFrame:
        """The terms with their ``idf``."""
        raw_idf = _raw_idf(self.chunk_total)
        mean_idf = (
            _mean_idf(self.terms, self.chunk_total)
            if self.mean_idf is None
            else self.mean_idf
        )
        return self.terms.withColumn(
            "idf", F.when(raw_idf >= 0, raw_idf).otherwise(self.bm25.floor * mean_idf)
        )

    def question_weights(self, questions: DataFrame) -> DataFrame:
        """Return ``question_id`` and ``weights``: each indexed term with its TF-IDF weight and ``chunk_count``."""
        counts = token_counts(tokens("question", self.token_pattern))
        question_terms = questions.select("question_id", F.inline(counts))
        weight = F.struct(
            "term", (F.col("tf") * F.col("idf")).alias("weight"), "chunk_count"
        )
        matched_weights = join_lookup(
            question_terms, self.weighted_terms, ["term"]
        ).select("question_id", weight.alias("weight"))
        # Each collected list is bounded by its question's length. Questions with no indexed terms get an empty list.
        all_weights = matched_weights.unionByName(
            questions.select("question_id"), allowMissingColumns=True
        )
        return all_weights.groupBy("question_id").agg(
            F.sort_array(F.collect_list("weight")).alias("weights")
        )

    def search(self, questions: DataFrame, k: int = 6) -> DataFrame:
        """Return the top `k` chunks per question. All chunks are eligible, so some hits may have a score of 0."""
        weighted_questions = self.question_weights(questions)
        if self.postings is None:
            return self._search_all_chunks(weighted_questions, k)
        weighted_questions = materialize(weighted_questions)
        eligible_questions = self._promising(weighted_questions, k)
        num_questions, num_eligible = run_concurrently(
            weighted_questions.sparkSession,
            weighted_questions.count,
            eligible_questions.count,
        )
        if num_eligible < min(num_questions, _MAX_SINGLE_PASS_QUESTIONS):
            return self._search_all_chunks(weighted_questions, k)
        resolved_hits = materialize(self._search_candidates(eligible_questions, k))
        unresolved = materialize(
            weighted_questions.join(resolved_hits, "question_id", "left_anti")
        )
        return (
            resolved_hits
            if unresolved.isEmpty()
            else resolved_hits.unionByName(self._search_all_chunks(unresolved, k))
        )

    def _promising(self, weighted_questions: DataFrame, k: int) -> DataFrame:
        """Return the questions eligible for a postings lookup.

        Each includes its ``rare`` terms and an upper ``bound`` on the score from its other terms.
        """
        rare_threshold = max(RARE_SHARE * self.chunk_total, RARE_CHUNKS)
        rare_terms = F.filter(
            "weights",
            lambda term: (term["chunk_count"] <= rare_threshold) & (term["weight"] > 0),
        )
        common_terms = F.array_except("weights", "rare")

        def sum_positive(terms: Column | str, field_name: str) -> Column:
            return F.aggregate(
                terms,
                F.lit(0.0),
                lambda acc, term: acc + F.greatest(term[field_name], F.lit(0)),
            )

        with_bounds = weighted_questions.withColumn("rare", rare_terms).withColumns(
            {
                "only_rare": F.size(common_terms) == 0,
                "bound": sum_positive(common_terms, "weight") * (self.bm25.k1 + 1),
            }
        )
        can_prune = (sum_positive("rare", "chunk_count") >= k) & (
            sum_positive("rare", "weight") > sum_positive(common_terms, "weight")
        )
        return with_bounds.filter(F.col("only_rare") | can_prune)

    def _candidates(self, eligible_questions: DataFrame, k: int) -> DataFrame:
        """Return the chunks matching each question's rare terms, plus the corpus's first `k`, which win ties at 0."""
        terms = eligible_questions.select(
            "question_id", F.explode("rare.term").alias("term")
        ).select("question_id", _term_hash())
        matching_chunks = lookup_join(terms, self.postings, ["term_key"]).select(
            "question_id", *CHUNK_KEY
        )
        first_keys = self.chunks.select(*CHUNK_KEY).orderBy(*CHUNK_KEY).take(k)
        key_structs = [
            F.struct(F.lit(row_no).cast("bigint"), F.lit(pos))
            for row_no, pos in first_keys
        ]
        fallback_keys = F.array(key_structs).cast(
            "array<struct<row_no: bigint, pos: int>>"
        )
        return matching_chunks.union(
            eligible_questions.select("question_id", F.inline(fallback_keys))
        ).distinct()

    def _search_candidates(self, eligible_questions: DataFrame, k: int) -> DataFrame:
        """Return hits for the questions whose top `k` candidates cannot be outranked by any other chunk."""
        candidates = lookup_join(
            materialize(self._candidates(eligible_questions, k)),
            self._counted,
            CHUNK_KEY,
        )
        scored = candidates.join(
            eligible_questions.select("question_id", "weights"), "question_id"
        )
        scored = scored.withColumn("score", self.pair_score()).drop(
            "weights", "length", "counts"
        )
        quantized_score = F.rint(F.col("score") * 10**_SCORE_DECIMALS)
        hits = materialize(
            top_k_per_group(
                scored, ["question_id"], [quantized_score.desc(), *CHUNK_KEY], k
            )
        )
        exceeds_bound = (F.col("rank") == k) & (
            quantized_score > F.col("bound") * 10**_SCORE_DECIMALS + 1
        )
        resolved_ids = (
            hits.join(eligible_questions, "question_id")
            .filter(F.col("only_rare") | exceeds_bound)
            .select("question_id")
        )
        return hits.join(resolved_ids, "question_id", "left_semi")

    def _search_all_chunks(self, weighted_questions: DataFrame, k: int) -> DataFrame:
        return best_chunks(
            weighted_questions.withColumnRenamed("weights", "features"),
            self._counted.withColumn("features", F.struct("length", "counts")).drop(
                "length", "counts"
            ),
            partial(_make_bm25_scorer, saturation=self._saturation),
            question_bytes=F.octet_length(F.array_join("features.term", ""))
            + 20 * F.size("features"),
            k=k,
            decimals=_SCORE_DECIMALS,
        )

    @property
    def _counted(self) -> DataFrame:
        return self.chunks.drop("text", KEY)

    def pair_score(self) -> Column:
        """Return the BM25 score of a row with one question's ``weights`` and one chunk's ``length`` and ``counts``."""

        def add_term_score(acc: Column, question_term: Column) -> Column:
            chunk_term = F.get(
                F.filter(
                    "counts", lambda entry: entry["term"] == question_term["term"]
                ),
                0,
            )
            return acc + F.coalesce(
                question_term["weight"]
                * self._saturation(chunk_term["tf"], F.col("length")),
                F.lit(0.0),
            )

        return F.aggregate("weights", F.lit(0.0), add_term_score)

    @property
    def _saturation(self) -> Callable:
        mean_length = self.token_total / self.chunk_total if self.token_total else 1.0
        return partial(self.bm25.saturation, mean_length=mean_length)


def build_keyword_searcher(
    chunks: DataFrame,
    token_pattern: str = NON_WHITESPACE_PATTERN,
    keep_text: bool = False,
) -> KeywordSearcher:
    """Build a searcher in scratch space without postings, which is cheaper for a one-off search with few questions."""
    counted_chunks = with_term_counts(chunks, token_pattern)
    counted_chunks = materialize(
        counted_chunks if keep_text else counted_chunks.drop("text")
    )
    spark = chunks.sparkSession
    signed_chunks = counted_chunks.withColumn("sign", F.lit(1))
    terms, totals = run_concurrently(
        spark,
        lambda: materialize(_aggregate_term_counts(signed_chunks)),
        lambda: _compute_corpus_totals(signed_chunks),
    )
    return KeywordSearcher(counted_chunks, terms, *totals, token_pattern)


def build_indexed_searcher(
    chunks: DataFrame, token_pattern: str = NON_WHITESPACE_PATTERN
) -> KeywordSearcher:
    """Index `chunks` in scratch space, with postings, for a potentially large table of questions."""
    store = SegmentStore(
        chunks.sparkSession, scratch_dir(chunks.sparkSession, "keywords")
    )
    with store.new(FULL) as segment:
        counted_chunks = segment.write(
            "chunks", with_term_counts(chunks, token_pattern).drop("text")
        )
        run_concurrently(
            segment.spark,
            partial(write_counts, segment, counted_chunks),
            partial(write_postings, segment, counted_chunks),
        )
    return KeywordSearcher.open(store.snapshot(), token_pattern)


def _term_hash() -> Column:
    """Hash the term into a postings key. Collisions are safe: they add candidates but never affect scores."""
    return F.xxhash64("term").alias("term_key")


def _aggregate_term_counts(signed_chunks: DataFrame) -> DataFrame:
    by_term = signed_chunks.select("sign", F.inline("counts")).groupBy("term")
    return by_term.agg(
        F.sum("sign").alias("chunk_count"),
        F.sum(F.col("sign") * F.col("tf")).alias("occurrences"),
    )


def _compute_corpus_totals(signed_chunks: DataFrame) -> tuple[int, int]:
    """Return the net chunk count and token count."""
    return tuple(
        signed_chunks.withColumn("tokens", F.col("sign") * F.col("length"))
        .agg(*_sum_columns("sign", "tokens"))
        .first()
    )


def _raw_idf(chunk_total: int) -> Column:
    doc_freq = F.col("chunk_count")
    return F.log(chunk_total - doc_freq + 0.5) - F.log(doc_freq + 0.5)


def _mean_idf(terms: DataFrame, chunk_total: int) -> float:
    return terms.agg(F.coalesce(F.avg(_raw_idf(chunk_total)), F.lit(0.0))).first()[0]


def _sum_columns(*names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def _make_bm25_scorer(
    questions: pa.Array, saturation: Callable
) -> Callable[[pa.Array], np.ndarray]:
    """Return a scorer that builds an inverted index per batch, so a question only visits chunks with its terms."""
    question_terms = questions.flatten()
    encoded_terms = question_terms.field("term").dictionary_encode()
    question_indices = pc.list_parent_indices(questions)
    term_weights = list(
        zip(
            question_indices.to_pylist(),
            encoded_terms.indices.to_pylist(),
            question_terms.field("weight").to_pylist(),
        )
    )

    def score(chunks: pa.Array) -> np.ndarray:
        counts = chunks.field("counts")
        chunk_terms = counts.flatten()
        term_ids = (
            pc.index_in(chunk_terms.field("term"), encoded_terms.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        match_indices = np.flatnonzero(term_ids >= 0)
        match_indices = match_indices[
            np.argsort(term_ids[match_indices], kind="stable")
        ]
        chunk_indices = pc.list_parent_indices(counts).to_numpy()[match_indices]
        saturated_tf = saturation(
            chunk_terms.field("tf").to_numpy()[match_indices],
            chunks.field("length").to_numpy()[chunk_indices],
        )
        offsets = np.searchsorted(
            term_ids[match_indices], np.arange(len(encoded_terms.dictionary) + 1)
        ).tolist()
        scores = np.zeros((len(questions), len(chunks)))
        for question_index, term_id, weight in term_weights:
            start = offsets[term_id]
            end = offsets[term_id + 1]
            if start < end:
                scores[question_index][chunk_indices[start:end]] += (
                    weight * saturated_tf[start:end]
                )
        return scores

    return score
