"""Detects and removes passages of benchmark items in training texts.

Tasks stream their documents' words through a suffix automaton of the items, so the corpus is not shuffled. A benchmark
too large for one automaton is partitioned. Tasks build one automaton per partition and write it to shared scratch
space. Each batch of documents is then scanned against every automaton in turn, so the corpus is read only once.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from civiclake.llm.batches import rebatch_by_bytes
from civiclake.llm.corpus import drop_null_ids, text_or_empty
from civiclake.llm.files import created_whole, open_input_file
from civiclake.llm.suffix_automaton import ItemAutomaton
from civiclake.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from civiclake.runtime import scratch_dir
from civiclake.sources import storage

_MATCH_FIELDS = {
    "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    "item_ids": pa.list_(pa.string()),
    "longest_match": pa.int64(),
}
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        **_MATCH_FIELDS,
        "clean_text": pa.string(),
    }
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds and size limits for contamination detection.

    A hit is a match of `window` words, or of an entire item if it is shorter. A document is contaminated when hits
    cover at least `coverage_percent` of its words. Each automaton indexes about `automaton_bytes` of items and needs
    roughly 100 times that much memory.
    """

    window: int = 13
    coverage_percent: int = 5
    automaton_bytes: int = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Match every document against the items (``item_id``, ``text``) of a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Returns for each row:
    ``doc_id``, ``n_words``, ``n_hit``, the matched word ranges as ``spans``, the matched ``item_ids`` as sorted
    strings, the ``longest_match`` with a single item, ``clean_text`` with the spans removed (null if there are no
    spans) and ``contaminated``.

    Texts and items without words never match, nor does an empty benchmark. Duplicate items count once. Items with a
    null id match normally and are reported under a single empty id. See `corpus` for other edge cases.
    """
    scanned = _scan_documents(docs.select("doc_id", "text"), benchmark, config)
    return scanned.select(
        "doc_id", "found.*", _is_contaminated(config).alias("contaminated")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, keeping all columns.

    Each span is replaced with a newline, and ``n_chars`` is updated if present. Rows without matches are unchanged.
    """
    clean_text = F.col("found.clean_text")
    row = F.col("row").withField("text", F.coalesce(clean_text, "row.text"))
    if "n_chars" in docs.columns:
        n_chars = F.length(clean_text).cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(n_chars, "row.n_chars"))
    return (
        _scan_documents(docs, benchmark, config)
        .where(~_is_contaminated(config))
        .select(row.alias("row"))
        .select("row.*")
    )


def _is_contaminated(config: ContaminationConfig) -> Column:
    n_hit = F.col("found.n_hit")
    return (n_hit > 0) & (
        100 * n_hit >= config.coverage_percent * F.col("found.n_words")
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each input row as the struct ``row``, with its scan result in ``found``."""
    rows = drop_null_ids(docs).select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        F.struct("*").alias("row"),
    )
    # The explode blocks predicate pushdown, which would otherwise evaluate the scan UDF a second time.
    return rows.withColumn(
        "found",
        F.explode(
            F.array(_scan_text_column(_build_automaton_files(benchmark, config)))
        ),
    )


def _build_automaton_files(
    benchmark: DataFrame, config: ContaminationConfig
) -> list[str]:
    """Build and write one automaton per benchmark partition on the executors, and return the file paths."""
    spark = benchmark.sparkSession
    output_dir = storage.qualify_path(spark, scratch_dir(spark, "automata"))

    def write_automaton(partition: pa.Table) -> pa.Table:
        automaton = ItemAutomaton(
            partition["item_id"].to_pylist(),
            partition["text"].combine_chunks(),
            config.window,
        )
        with created_whole(
            file := f"{output_dir}/{partition['part'][0]}.automaton"
        ) as stream:
            stream.write(automaton.to_bytes())
        return pa.table({"file": [file]})

    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("item_id"), text_or_empty().alias("text"))
    n_partitions = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // config.automaton_bytes + 1
    # Add an empty placeholder item, which never matches, so that an empty benchmark still produces an automaton.
    items = items.union(
        spark.range(1, numPartitions=1).select(F.lit(""), F.lit(""))
    ).distinct()
    grouped_items = items.withColumn(
        "part", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))
    ).groupBy("part")
    return sorted(
        row.file
        for row in grouped_items.applyInArrow(write_automaton, "file string").collect()
    )


def _scan_text_column(files: list[str]) -> Column:
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _AutomatonCache(files)
        for texts in batches:
            yield pa.array(cache.examine(texts), _SCAN_RESULT_TYPE)

    return F.arrow_udf(scan_batches, from_arrow_type(_SCAN_RESULT_TYPE))("text")


class _AutomatonCache:
    """Loads stored automata on demand, keeping one in memory at a time per task."""

    def __init__(self, files: list[str]):
        self._files, self._held = list(files), {}

    def examine(self, texts: pa.Array) -> list[dict]:
        """Return each text's scan result. The file order alternates, so each batch starts with the cached automaton."""
        chunks = [
            (chunk, defaultdict(list))
            for chunk in rebatch_by_bytes([pa.record_batch({"text": texts})])
        ]
        results = []
        self._files.reverse()
        for file in self._files:
            for chunk, matches in chunks:
                words = TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC)
                for row_index, *match in self._loaded(file).matches(words):
                    matches[row_index].append(match)
                if file == self._files[-1]:
                    results += _summarize_matches(chunk, words, matches)
        return results

    def _loaded(self, file: str) -> ItemAutomaton:
        if file not in self._held:
            self._held.clear()
            with open_input_file(file) as stream:
                self._held[file] = ItemAutomaton.from_bytes(stream.read())
        return self._held[file]


def _summarize_matches(
    chunk: pa.RecordBatch, words: TokenizedTexts, matches: dict[int, list]
) -> list[dict]:
    empty_result = {"n_hit": 0, "spans": [], "item_ids": [], "longest_match": 0}
    results = [
        {"n_words": count, **empty_result} for count in np.diff(words.bounds).tolist()
    ]
    for row_index, row_matches in matches.items():
        span_lists, item_sets, lengths = zip(*row_matches)
        spans = _merge_spans(
            sorted(span for span_list in span_lists for span in span_list)
        )
        results[row_index] |= {
            "n_hit": sum(end - start for start, end in spans),
            "spans": spans,
            "item_ids": sorted(set().union(*item_sets)),
            "longest_match": max(lengths),
            "clean_text": _remove_spans(
                chunk["text"][row_index].as_buffer().to_pybytes(),
                spans,
                words,
                row_index,
            ),
        }
    return results


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = spans[:1]
    for start, end in spans:
        if start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def _remove_spans(
    text: bytes, spans: list[tuple[int, int]], words: TokenizedTexts, row_index: int
) -> str:
    word_starts, word_ends = (np.array(spans) + words.bounds[row_index]).T
    byte_starts = words.starts[word_starts] - words.text_bounds[row_index]
    byte_ends = words.ends[word_ends - 1] - words.text_bounds[row_index]
    clean_fragments = (
        text[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, len(text)])
    )
    return b"\n".join(clean_fragments).decode(errors="replace")
