"""Run one of the corpus queries on a folder of Parquet tables: ``python -m civiclake.llm <query> ...``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from civiclake.llm import queries

_QUERIES = (
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copy_groups,
    queries.benchmark_contamination,
    queries.packed_sequences,
    queries.grammar_compressed_tokens,
    queries.language_model_scores,
    queries.document_languages,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="civiclake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        query_parser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        query_parser.add_argument(
            "--data", required=True, help="a folder of <table>.parquet"
        )
        query_parser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
        query_parser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"civiclake {options.query.__name__}"
    ).getOrCreate()
    options.query(spark, options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
