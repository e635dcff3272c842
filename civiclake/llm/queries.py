"""Queries that run each operator on a directory of Parquet tables and return one verifiable row per item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    language_model,
    packing,
    token_shards,
    toxicity,
    warc,
)
from civiclake.llm.corpus import in_fold
from civiclake.llm.tokens import tokenizer_file
from civiclake.runtime import scratch_dir
from civiclake.sources.inputs import repartition_if_small


def read(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``. With `spread`, repartition a small table across all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    return repartition_if_small(df, path) if spread else df


def grammar_compressed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token shards, read them back, and return each document's offset, token count and checksum."""
    shard_dir = scratch_dir(spark, "token-shards")
    token_shards.write_shards(
        read(spark, data_dir, "documents"),
        shard_dir,
        tokenizer_file("byte_bpe_50k.json"),
        end_id=0,
    )
    n_tokens = (F.length("ids") / 4).cast("bigint")
    tokenized_docs = token_shards.read_shards(spark, shard_dir)
    return tokenized_docs.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document deduplication keeps."""
    return exact_dedup.find_duplicates(read(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six sevenths of the corpus."""
    docs = read(spark, data_dir, "documents", spread=True)
    held_out = in_fold(2, 7)
    model = language_model.train(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard similarity >= 0.75 on five-word shingles)."""
    return jaccard_join.find_groups_and_links(read(spark, data_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each document segment's position, ids and checksum."""
    sequences = packing.pack(
        docs, tokenizer_file("word_bpe_49k.json"), end_id=1, length=2048
    )
    return packing.pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed sequences, with the checksum of its ids."""
    return packed_pieces(read(spark, data_dir, "documents", spread=True)).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out from training."""
    docs = read(spark, data_dir, "documents", spread=True)
    held_out = in_fold(1, 3)
    predictions = language_id.identify(docs, language_id.train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a digest of the matching item ids."""
    docs = read(spark, data_dir, "documents", spread=True)
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, read them back, and return each record's metadata."""
    archive_dir = scratch_dir(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentence count, after training on two thirds of the labels."""
    docs = read(spark, data_dir, "documents", spread=True)
    held_out = in_fold(1, 3)
    model = toxicity.train(docs, read(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model, threshold=0.7).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        F.size("sentences").alias("n_offending"),
    )
