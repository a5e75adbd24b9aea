"""Run a corpus query from the command line. See ``python -m chainlake.llm --help``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from chainlake.llm import queries
from chainlake.session import build_session
from chainlake.storage import scratch

_QUERIES = (
    queries.page_texts,
    queries.document_toxicity,
    queries.document_licenses,
    queries.document_secrets,
    queries.boilerplate_free_documents,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.embedding_neighbours,
    queries.piece_round_trips,
    queries.packed_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, write its result as Parquet and clean up the scratch data."""
    parser = ArgumentParser(prog="python -m chainlake.llm")
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        command = commands.add_parser(query.__name__, help=query.__doc__)
        command.set_defaults(query=query)
        command.add_argument(
            "--tables", required=True, help="folder of the corpus tables"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = build_session()
    args.query(spark, args.tables).write.parquet(args.output)
    scratch.cleanup_scratch(spark)


if __name__ == "__main__":
    main()
