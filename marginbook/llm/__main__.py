"""Apply one corpus operator to a folder of Parquet tables, and publish the result in a store."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from marginbook import build_session, work_area
from marginbook.llm import queries
from marginbook.llm.tasks import step_settings
from marginbook.sources.store import overwrite_table

COMMANDS = {
    "identify-languages": queries.corpus_languages,
    "dedup-lines": queries.deduplicated_lines,
    "dedup-passages": queries.deduplicated_passages,
    "group-near-duplicates": queries.near_duplicate_components,
    "find-contamination": queries.benchmark_contamination,
    "replace-pii": queries.surrogate_documents,
    "scan-secrets": queries.leaked_secrets,
    "whiten-embeddings": queries.whitened_vectors,
    "build-manifest": queries.manifest_nodes,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and overwrite the target table named after its query with the result."""
    parser = argparse.ArgumentParser(
        prog="python -m marginbook.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
        subparser.add_argument(
            "--source", required=True, help="folder of Parquet tables"
        )
        subparser.add_argument(
            "--target", required=True, help="store that gets the result"
        )
    args = parser.parse_args(argv)

    spark = build_session()
    query = COMMANDS[args.command]
    surrogate_key = spark.conf.get(queries.SURROGATE_KEY_CONF, None)
    if query is queries.surrogate_documents and not surrogate_key:
        parser.error(
            f"set {queries.SURROGATE_KEY_CONF}: published surrogates need a secret key"
        )
    with work_area(spark), step_settings(spark):
        result_df = overwrite_table(
            query(spark, args.source), args.target, query.__name__
        )
    print(f"{query.__name__}: {result_df.count()} rows")


if __name__ == "__main__":
    main()
