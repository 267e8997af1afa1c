"""Run one corpus operator over a folder of Parquet tables, and write its result as Parquet."""

import argparse

from pyspark.sql import SparkSession

from skylag.llm import queries

QUERIES = (
    queries.nearest_neighbours,
    queries.personal_data,
    queries.predicted_languages,
    queries.language_model_scores,
    queries.exact_duplicates,
    queries.packed_pieces,
    queries.stored_tokens,
    queries.near_duplicates,
    queries.bpe_round_trip,
    queries.toxicity_scores,
)


def main(argv: list[str] | None = None) -> None:
    """Run the query named in ``argv``."""
    parser = argparse.ArgumentParser(prog="python -m skylag.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("skylag").getOrCreate()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
