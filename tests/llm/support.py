"""Synthetic corpora and shared helpers for the LLM tests."""

import random
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civiclake.llm.tokens import tokenizer_file
from civiclake.runtime import create_small_df

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "sch ung ein ach keit ü tz ver ge pf".split(),
    "cc": "ción ado os ñ que ll mente ez co rr".split(),
}

# Column names that the operators also use, for testing name collisions.
CLASHING_COLUMNS = "row found score label count digest part start ids version keep_id component_id entry content".split()


def generate_prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate synthetic text with about eight words per sentence."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 1 / 8) for word in words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, very long and equal texts, a duplicate row, and extreme or null IDs."""
    long_text = generate_prose(random.Random(0), 30_000)
    return [
        (-(2**63), None),
        (-5, ""),
        (-4, " \t\r\n"),
        (-3, "Twice the SAME\x00row, ünïcode 😀"),
        (-3, "Twice the SAME\x00row, ünïcode 😀"),
        (-2, long_text),
        (-1, "x" * 3_000),
        (2**63 - 1, long_text),
        (None, "nameless"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = "", partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame with extra columns to expose name collisions."""
    docs_df = create_small_df(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(partitions)
    return with_clashing_columns(docs_df)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def readable_rows(rows: list[tuple]) -> list[tuple[int, str]]:
    """Return sorted (doc_id, text) pairs, dropping null IDs and treating null text as empty, as the operators do."""
    return sorted((row[0], row[1] or "") for row in rows if row[0] is not None)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, text: str) -> list[int]:
    return library_tokenizer(name).encode(text, add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def assert_gradients(
    loss_fn, weights: dict[str, np.ndarray], gradients: dict[str, np.ndarray]
) -> None:
    """Assert that each gradient matches a central finite difference of the loss along a random direction."""
    assert set(gradients) == set(weights)
    for name, values in weights.items():
        step = 1e-6 * np.random.default_rng(0).standard_normal(values.shape)
        values += step
        loss_plus = loss_fn()
        values -= 2 * step
        loss_minus = loss_fn()
        values += step
        np.testing.assert_allclose(
            (loss_plus - loss_minus) / 2,
            np.vdot(gradients[name], step),
            rtol=1e-4,
            err_msg=name,
        )
