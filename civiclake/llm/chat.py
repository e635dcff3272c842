"""Formats conversations as training windows that fit a token budget and train on each assistant turn exactly once."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.llm import chat_template
from civiclake.llm.batches import sizes_to_offsets, rebatch_by_bytes, concat_ranges
from civiclake.llm.corpus import broadcast_if_small
from civiclake.llm.tokens import TokenEncoder
from civiclake.runtime import materialize

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


@dataclass(frozen=True)
class WindowLimits:
    """Size limits for training windows.

    A window holds at most `tokens` tokens. It repeats at most `history_turns` earlier turns, totaling at most
    `history_tokens` tokens. Windows never cross a multiple of `segment_turns`, so a conversation of any length can be
    split across tasks.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    segment_turns: int = 256

    def __post_init__(self):
        if self.history_turns >= self.segment_turns:
            raise ValueError("a segment must have more turns than the history")


def format_windows(
    turns: DataFrame, tokenizer: str, budget: WindowLimits = WindowLimits()
) -> DataFrame:
    """Build training windows of whole turns from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window starts with ``n_repeated`` context turns: the system turn, if the conversation begins with one, and the
    most recent history that fits. New turns follow, starting at position ``first_turn``. Only the text of new assistant
    turns is a loss target, marked by ``loss_spans`` (code point offsets into ``text``) and by ``loss_mask`` over
    ``input_ids``. Delimiters and texts are tokenized separately, so no token straddles a target boundary. A turn that
    exceeds the budget is not truncated: it gets a window without history, flagged ``over_budget``.

    Null texts and roles are treated as empty strings. Rows are ordered by turn with nulls last, then by role and text,
    and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces no windows.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    entry = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").cast("bigint").alias("turn"),
        role,
        text,
    )
    entries = turns.select(F.col("conv_id").cast("bigint"), entry.alias("entry"))

    turn_counts = entries.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = broadcast_if_small(
        materialize(
            turn_counts.where(F.col("count") > budget.segment_turns).drop("count")
        )
    )
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    segmented = entries.join(long_ids, is_long, "left_anti").withColumns(
        {"segment": F.lit(0), "is_new": F.lit(True)}
    )
    if not long_ids.isEmpty():
        segmented = segmented.unionByName(
            _split_into_segments(entries.join(long_ids, is_long, "left_semi"), budget)
        )

    segments = segmented.groupBy("conv_id", "segment").agg(
        F.array_sort(F.collect_list("entry")).alias("entries"),
        F.count_if(~F.col("is_new")).alias("n_context"),
        F.sum(F.octet_length("entry.text") + 64).alias("bytes"),
    )
    return segments.mapInArrow(
        partial(_format, TokenEncoder(tokenizer), budget),
        from_arrow_schema(_WINDOW_SCHEMA),
    )


def transcript_digests(windows: DataFrame) -> DataFrame:
    """Compute conversation digests from stored windows, to audit that nothing was lost, altered or trained on twice.

    Returns one row per conversation: ``n_turns`` and ``turns_sha256`` (over each role and text, both
    newline-terminated); ``loss_chars`` and ``loss_sha256`` over all unescaped targets; ``formatted_chars`` and
    ``n_windows``. Hashing is sequential, so a single task streams each conversation's windows without buffering them.
    """
    projected = windows.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans"
    )
    sorted_windows = projected.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(
        _digest_conversations, from_arrow_schema(_DIGEST_SCHEMA)
    )


def choose_spans(
    token_counts: np.ndarray, start: int, has_system: bool, budget: WindowLimits
) -> Iterator[tuple[list[int], range]]:
    """Yield the context and new turn indices of each window from turn `start` on, given every turn's token count."""
    offsets = sizes_to_offsets(token_counts)
    while start < len(token_counts):
        system_turns = [0] if has_system and start else []
        available_tokens = budget.tokens - offsets[len(system_turns)]
        history_budget = max(
            min(budget.history_tokens, available_tokens - token_counts[start]), 0
        )
        history_start = max(
            np.searchsorted(offsets, offsets[start] - history_budget),
            start - budget.history_turns,
            len(system_turns),
        )
        stop = max(
            np.searchsorted(offsets, offsets[history_start] + available_tokens, "right")
            - 1,
            start + 1,
        )
        yield [*system_turns, *range(history_start, start)], range(start, stop)
        start = stop


def _split_into_segments(entries: DataFrame, budget: WindowLimits) -> DataFrame:
    """Split long conversations into segments, replicating the system turn and the preceding history into each.

    Turn positions are prefix sums over blocks of sorted rows, so the per-conversation window functions process only
    one row per block.
    """
    partitioned = entries.withColumn(
        "source", F.spark_partition_id()
    ).repartitionByRange("conv_id", "entry", "source")
    index_columns = {
        "block": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    indexed = materialize(
        partitioned.sortWithinPartitions("conv_id", "entry").withColumns(index_columns)
    )
    blocks = indexed.groupBy("conv_id", "block").agg(
        F.min("row").alias("first_row"),
        F.count("*").alias("rows"),
        F.min("entry").alias("opening"),
    )
    conv_window = Window.partitionBy("conv_id")
    block_offset = F.sum("rows").over(conv_window.orderBy("block")) - F.col("rows")
    total_turns = F.sum("rows").over(conv_window)
    blocks = materialize(
        blocks.withColumns({"before": block_offset, "total": total_turns})
    )

    # A struct join key makes the join null-safe for conv_id.
    join_key = F.struct("conv_id", "block").alias("key")
    with_offsets = indexed.select("*", join_key).join(
        blocks.select(join_key, "before", "first_row"), "key"
    )
    position = F.col("before") + F.col("row") - F.col("first_row")
    segment_size = budget.segment_turns
    segment_ids = F.sequence(
        F.floor(position / segment_size),
        F.floor((position + budget.history_turns) / segment_size),
    )
    exploded = with_offsets.select(
        "conv_id", "entry", F.posexplode(segment_ids).alias("copy", "segment")
    )

    system_turns = blocks.where(
        (F.col("before") == 0) & (F.col("opening.role") == "system")
    )
    later_segment_ids = F.explode(
        F.sequence(F.lit(1), F.floor((F.col("total") - 1) / segment_size))
    )
    system_copies = system_turns.select(
        "conv_id", "opening", later_segment_ids, F.lit(False)
    )
    return exploded.select(
        "conv_id", "entry", "segment", (F.col("copy") == 0).alias("is_new")
    ).union(system_copies)


def _format(
    encoder: TokenEncoder, budget: WindowLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches, "bytes"):
        segments = chunk.to_pylist()
        turns = [turn for segment in segments for turn in segment["entries"]]
        # Piece 0 is the BOS token. Turn t is pieces 3t + 1 to 3t + 3: opening delimiter, text, closing delimiter.
        rendered = (
            chat_template.render_turn(turn["role"], turn["text"]) for turn in turns
        )
        pieces = [chat_template.BOS_TOKEN, *chain.from_iterable(rendered)]
        token_ids, offsets = encoder.encode(pa.array(pieces))
        piece_tokens = np.diff(offsets)
        turn_tokens = np.diff(offsets[1::3])
        is_assistant_text = np.zeros(len(pieces), bool)
        is_assistant_text[2::3] = [turn["role"] == "assistant" for turn in turns]

        windows, turn_offset, turn_budget = (
            [],
            0,
            replace(budget, tokens=budget.tokens - piece_tokens[0]),
        )
        for segment in segments:
            n_turns = len(segment["entries"])
            n_context = segment["n_context"]
            has_system = (
                n_context > budget.history_turns
                if segment["segment"]
                else turns[turn_offset]["role"] == "system"
            )
            for context_turns, new_turns in choose_spans(
                turn_tokens[turn_offset : turn_offset + n_turns],
                n_context,
                has_system,
                turn_budget,
            ):
                piece_indices = np.array(
                    [
                        0,
                        *(
                            3 * (turn_offset + turn) + part
                            for turn in (*context_turns, *new_turns)
                            for part in (1, 2, 3)
                        ),
                    ]
                )
                is_target = is_assistant_text[piece_indices] & (
                    piece_indices > 3 * (turn_offset + new_turns.start)
                )
                texts = [pieces[index] for index in piece_indices]
                char_offsets = sizes_to_offsets(list(map(len, texts)))
                windows.append(
                    {
                        "conv_id": segment["conv_id"],
                        "first_turn": segment["segment"] * budget.segment_turns
                        + new_turns.start
                        - n_context,
                        "n_repeated": len(context_turns),
                        "text": "".join(texts),
                        "loss_spans": list(
                            zip(
                                char_offsets[:-1][is_target],
                                char_offsets[1:][is_target],
                            )
                        ),
                        "input_ids": token_ids[
                            concat_ranges(
                                offsets[piece_indices], piece_tokens[piece_indices]
                            )
                        ].astype(np.int32),
                        "loss_mask": np.repeat(is_target, piece_tokens[piece_indices]),
                        "over_budget": piece_tokens[piece_indices].sum()
                        > budget.tokens,
                    }
                )
            turn_offset += n_turns
        yield pa.RecordBatch.from_pylist(windows, _WINDOW_SCHEMA)


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    windows = chain.from_iterable(
        chunk.to_pylist() for chunk in rebatch_by_bytes(batches)
    )
    digests = (
        {"conv_id": conv_id, **_digest(group)}
        for conv_id, group in groupby(windows, lambda window: window["conv_id"])
    )
    for digest_batch in batched(digests, 10_000):
        yield pa.RecordBatch.from_pylist(list(digest_batch), _DIGEST_SCHEMA)


def _digest(windows: Iterator[dict]) -> dict:
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    turns_hash = hashlib.sha256()
    targets_hash = hashlib.sha256()
    for window in windows:
        for role, text in islice(
            chat_template.parse_turns(window["text"]), window["n_repeated"], None
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = chat_template.unescape(window["text"][span["start"] : span["end"]])
            targets_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": targets_hash.hexdigest(),
    }
