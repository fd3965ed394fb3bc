"""Command-line interface: ``python -m reelreach.llm <job> --source <corpus folder> --output <new folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from reelreach.llm import queries
from reelreach.session import build_session

JOBS = (
    queries.page_texts,
    queries.document_languages,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.rule_verdicts,
    queries.shingle_duplicates,
    queries.vector_duplicates,
    queries.source_mix,
    queries.length_batches,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="reelreach.llm", description="Prepare a text corpus for training."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__.replace("%", "%%"))
        command.set_defaults(job=job)
        command.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    args.job(
        build_session(f"reelreach {args.job.__name__}"), args.source
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
