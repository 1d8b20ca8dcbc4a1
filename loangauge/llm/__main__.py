"""Run a named corpus query from the command line: ``python -m loangauge.llm <query> --input ... --output ...``."""

import argparse
from collections.abc import Sequence

from loangauge.llm import queries
from loangauge.session import create_spark_session
from loangauge.sources.parquet import publish

QUERIES = (
    queries.main_texts,
    queries.languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.personal_data,
    queries.exact_copies,
    queries.near_copies,
    queries.benchmark_leaks,
    queries.source_mix,
    queries.archived_pages,
    queries.whitened_embeddings,
    queries.document_proofs,
    queries.piece_encodings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m loangauge.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder of <table>.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder to replace with the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    publish(args.query(create_spark_session(), args.input), args.output)


if __name__ == "__main__":
    main()
