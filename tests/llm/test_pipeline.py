"""Test that each pipeline stage drops exactly the records injected for it. The toxic term is synthetic."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from civiclake.runtime import materialize, create_small_df
from tests.llm.support import (
    WORD_BPE,
    documents,
    reference_token_ids,
    edge_case_rows,
    generate_prose,
    readable_rows,
)

BENCHMARK_ITEM = generate_prose(random.Random(18), 20, "cc")


def write_tables(spark, output_dir, rows, labels):
    rows = [
        (doc_id, text, None, "hot", text and len(text) or 0) for doc_id, text in rows
    ]
    documents(
        spark, rows, ", lang string, source string, n_chars bigint"
    ).write.parquet(f"{output_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture
def data_dir(spark, tmp_path):
    rng = random.Random(19)
    clean_docs = {doc_id: generate_prose(rng, 120) for doc_id in range(60)}
    toxic_docs = {
        doc_id: f"{generate_prose(rng, 60)} grobnak {generate_prose(rng, 60)}"
        for doc_id in range(100, 115)
    }
    injected_docs = {200: clean_docs[0], 201: f"{clean_docs[1]} er on"}
    injected_docs |= {
        202: f"{generate_prose(rng, 50)} {BENCHMARK_ITEM}",
        203: f"{BENCHMARK_ITEM} {generate_prose(rng, 900)}",
    }
    labels = [(doc_id, 0) for doc_id in range(40)] + [
        (doc_id, 1) for doc_id in range(100, 110)
    ]
    return write_tables(
        spark,
        tmp_path,
        [*edge_case_rows(), *(clean_docs | toxic_docs | injected_docs).items()],
        labels,
    )


def test_stages_drop_expected_documents_and_pack_remainder(spark, data_dir):
    dropped_ids_by_stage = {
        "toxicity": list(range(100, 115)),
        "exact_dedup": [-(2**63), -3, -2, 0],
        "jaccard_join": [201],
        "decontamination": [202],
    }
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    expected_ids = [doc_id for doc_id, _ in readable_rows(docs_df.collect())]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids_by_stage[name]:
            expected_ids.remove(doc_id)
        assert (
            docs_df.dtypes == expected_dtypes
            and sorted(row.doc_id for row in docs_df.collect()) == expected_ids
        ), name

    texts = dict(readable_rows(docs_df.collect()))
    assert texts[203].startswith("\n") and BENCHMARK_ITEM not in texts[203]
    token_ids = {
        doc_id: np.array([*reference_token_ids(WORD_BPE, text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = pack(spark, docs_df, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
