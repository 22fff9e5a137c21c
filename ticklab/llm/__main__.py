"""Run a predefined corpus query on a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from ticklab.llm import queries
from ticklab.session import build_session, local_settings

QUERIES = {
    query.__name__: query
    for query in (
        queries.rule_verdicts,
        queries.quality_scores,
        queries.document_languages,
        queries.near_duplicate_groups,
        queries.without_repeated_sentences,
        queries.without_repeated_bytes,
        queries.source_mix,
        queries.token_digests,
        queries.section_token_counts,
        queries.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line."""
    parser = argparse.ArgumentParser(prog="python -m ticklab.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument("tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = build_session(local_settings(args.local) if args.local else None)
    QUERIES[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
