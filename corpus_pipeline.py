"""From raw documents to packed training sequences.

Each stage consumes the previous stage's output. Outputs are written to Parquet and read back, so losing an executor
recomputes at most part of one stage. Every stage except the last preserves its input columns.

Rows with a null ``doc_id`` are dropped. Null text is treated as empty: it is not toxic, deduplication keeps one empty
document, and that document is packed as a single EOS token. Duplicate rows are reduced to one. Empty input produces
no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from civiclake.llm import decontamination, exact_dedup, jaccard_join, toxicity
from civiclake.llm.queries import packed_pieces, read
from civiclake.runtime import scratch_dir, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in `sf_dir`."""
    model = toxicity.train(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest ID."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.75 on five-word shingles), keeping the smallest ID in each cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%, and remove benchmark passages from the rest."""
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each document piece with its position and token IDs."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's intermediate tables are released once its output is written."""
    docs = read(spark, sf_dir, "documents", spread=True)
    staging_dir = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents, labels and benchmark as .parquet",
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.data
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
