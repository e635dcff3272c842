"""Tests for ONNX inference, using tiny synthetic models whose outputs can be computed by hand."""

import numpy as np
import pytest

from civiclake.queries import models
from civiclake.runtime import create_small_df
from civiclake.search import onnx_models
from tests.support import collect_sorted_rows

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

VOCABULARY = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "data": 4, "forum": 5}
TOKEN_OUTPUTS = np.array(
    [[0, 0, 9], [0, 0, 0], [0, 0, 0], [0, 0, 0], [1, 0, 0], [0, 1, 0]], np.float32
)


def encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, since the ``onnx`` package isn't a dependency."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def write_model(model_dir, summed: bool) -> str:
    """Write a tokenizer and a model that looks up `TOKEN_OUTPUTS` per token and, if `summed`, sums them per window."""

    def encode_value_info(name, elem_type):
        return encode_protobuf_message(
            (1, name),
            (2, encode_protobuf_message((1, encode_protobuf_message((1, elem_type))))),
        )

    weights = encode_protobuf_message(
        (1, 6), (1, 3), (2, 1), (8, "weights"), (9, TOKEN_OUTPUTS.tobytes())
    )
    nodes = [
        encode_protobuf_message(
            (1, "weights"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
        )
    ]
    if summed:
        nodes.append(
            encode_protobuf_message(
                (1, "tokens"),
                (2, "sum"),
                (4, "ReduceSum"),
                (5, encode_protobuf_message((1, "axes"), (8, 1), (20, 7))),
            )
        )
    io_fields = [
        (11, encode_value_info("input_ids", 7)),
        (12, encode_value_info("sum" if summed else "tokens", 1)),
    ]
    graph = encode_protobuf_message(
        *[(1, node) for node in nodes], (2, "lookup"), (5, weights), *io_fields
    )
    model_dir.mkdir()
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf_message(
            (1, 7), (7, graph), (8, encode_protobuf_message((2, 11)))
        )
    )

    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(VOCABULARY, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 3), ("[CLS]", 2)
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir)


def test_sentence_model_embeds_all_windows_and_ignores_padding(spark, tmp_path):
    model = onnx_models.sentence_model(
        write_model(tmp_path / "model", summed=False), window=8
    )
    texts_df = create_small_df(
        spark,
        [(1, "data " * 30 + "forum " * 40), (2, "forum"), (3, None)],
        "n int, text string",
    ).coalesce(1)
    vectors = [
        vector
        for _, vector in collect_sorted_rows(
            model.embed(texts_df, "text"), "n", "embedding"
        )
    ]
    np.testing.assert_allclose(
        vectors, [[0.6, 0.8, 0], [0, 1, 0], [0, 0, 0]], atol=1e-6
    )


def test_pair_model_returns_max_window_score(spark, tmp_path):
    model = onnx_models.pair_model(
        write_model(tmp_path / "model", summed=True), window=9
    )
    rows = [
        (1, "data", "x " * 50 + "data data"),
        (2, None, "forum"),
        (3, "x " * 9 + "data", ""),
    ]
    pairs_df = create_small_df(
        spark, rows, "n int, question string, text string"
    ).coalesce(1)
    assert collect_sorted_rows(model.score(pairs_df), "n", "score") == [
        (1, 3),
        (2, 0),
        (3, 1),
    ]


@pytest.mark.parametrize(
    ("query", "setting", "summed"),
    [
        (models.embed_with_pretrained_model, models.SENTENCE_MODEL_SETTING, False),
        (models.rerank_with_pretrained_model, models.PAIR_MODEL_SETTING, True),
    ],
)
def test_queries_require_model_setting_and_report_model_path(
    spark, odd_dir, tmp_path, query, setting, summed
):
    with pytest.raises(ValueError, match=setting):
        query(spark, odd_dir)
    model_dir = write_model(tmp_path / "model", summed)
    spark.conf.set(setting, model_dir)
    try:
        rows = query(spark, odd_dir).collect()
    finally:
        spark.conf.unset(setting)
    assert {row.model for row in rows} == {model_dir}
