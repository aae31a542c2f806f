"""Run one of the corpus operators."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from parcelyard.llm import queries
from parcelyard.llm.archives import convert_archives
from parcelyard.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.likelihood_scores,
    queries.balanced_shards,
    queries.secret_spans,
    queries.near_duplicates,
    queries.token_counts,
    queries.packed_pieces,
    queries.benchmark_leaks,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="parcelyard.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for query in QUERIES:
        query_parser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        query_parser.add_argument(
            "tables", help="folder of the corpus's Parquet tables"
        )
        query_parser.add_argument("out", help="new folder for the result, as Parquet")
        query_parser.set_defaults(run=_store, query=query)
    convert_parser = subparsers.add_parser(
        "convert_archives", help="Convert a folder of ARC files to WARC."
    )
    convert_parser.add_argument("source")
    convert_parser.add_argument("target")
    convert_parser.set_defaults(run=_convert)
    args = parser.parse_args(argv)
    args.run(args)


def _store(args: Namespace) -> None:
    args.query(build_session(), args.tables).write.parquet(args.out)


def _convert(args: Namespace) -> None:
    convert_archives(build_session(), args.source, args.target).groupBy().sum().show()
