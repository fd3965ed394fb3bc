"""Command-line interface. Run ``python -m reelreach <command>`` or pass ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from reelreach.jobs import JOBS, JOBS_BY_AREA
from reelreach.plans.campaign.build import STAGES, TABLES, StageOrderError, rebuild
from reelreach.plans.campaign.settings import CampaignSettings
from reelreach.plans.delivery.experiment import campaign_uplift, log_campaign
from reelreach.plans.maintenance.genre_counts import merge_genre_counts
from reelreach.plans.maintenance.monthly_facts import add_to_months
from reelreach.plans.maintenance.rentals import upsert_rentals
from reelreach.plans.offers.supply import offered_films
from reelreach.session import build_session
from reelreach.sources.merged_table import BatchError
from reelreach.sources.schemas import SCHEMAS
from reelreach.sources.shop import Shop, SourceError
from reelreach.sources.table_store import TableStore
from reelreach.streaming import tables as live
from reelreach.streaming.feed import read_rental_stream

LIVE_TABLES = {
    table.__name__: table
    for table in (
        live.movie_table,
        live.distinct_rentals,
        live.top_category,
        live.top_actors,
        live.watched_films,
        live.genre_trend,
        live.activity_spells,
        live.offer_conversions,
    )
}


class UsageError(ValueError):
    """Raised when a command is given an invalid combination of options."""


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = CampaignSettings(
        **{field.name: getattr(args, field.name) for field in fields(CampaignSettings)}
    )
    written = rebuild(
        spark,
        args.source,
        args.target,
        args.run_id,
        args.stage or STAGES,
        args.stop_after,
        settings,
    )
    print(
        f"written: {', '.join(written)}"
        if written
        else f"run {args.run_id} has nothing left to write"
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    if args.target is not None:
        if "target" not in inspect.signature(job).parameters:
            raise UsageError(
                f"{args.job} keeps no tables of its own; use --output to store its result"
            )
        job = partial(job, target=args.target)
    result_df = job(spark, args.source)
    if args.output is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(args.output)


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    TableStore(spark, args.target).preview(args.table, args.order_by, args.rows).show(
        args.rows, truncate=40
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    raw_batch = Shop(spark, args.source, rental=spark.read.parquet(args.batch))
    raw_batch.check_schemas()
    batch = raw_batch.replace(rental=raw_batch.rental.select(SCHEMAS["rental"].names))
    for apply_batch in (upsert_rentals, merge_genre_counts, add_to_months):
        apply_batch(batch, args.target, args.batch_id)


def _launch(spark: SparkSession, args: argparse.Namespace) -> None:
    log_campaign(Shop(spark, args.source), args.log, args.campaign_date).groupBy(
        "in_control"
    ).count().show()


def _uplift(spark: SparkSession, args: argparse.Namespace) -> None:
    campaign_uplift(spark, args.source, args.log).write.parquet(args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    build_table = LIVE_TABLES[args.table]
    if build_table is live.offer_conversions:
        if args.campaign is None or args.campaign_date is None:
            raise UsageError("offer_conversions needs --campaign and --campaign-date")
        store = TableStore(spark, args.campaign)
        offers_df = offered_films(
            store.read("movie_recommendations"), store.read("actor_recommendations")
        )
        build_table = partial(
            build_table, offers=offers_df, campaign_date=args.campaign_date
        )
    shop = read_rental_stream(Shop(spark, args.source), args.feed, args.files_per_batch)
    build_table(shop, args.target).start(args.every).awaitTermination()


def _format_job_list() -> str:
    lines = []
    for area, jobs in JOBS_BY_AREA.items():
        lines += [
            area,
            *[
                f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ],
        ]
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    target = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--source", required=True, help="folder of the seven source tables"
    )
    target.add_argument("--target", required=True, help="folder of the stored tables")
    parser = argparse.ArgumentParser(
        prog="reelreach", description="Campaign tables and analytics for a rental shop."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    commands.add_parser("list", help="list the jobs")

    command = commands.add_parser(
        "rebuild",
        parents=[source, target],
        help="rebuild or resume the campaign's tables",
    )
    command.set_defaults(action=_rebuild)
    command.add_argument(
        "--run-id",
        required=True,
        help="repeat it to resume a stopped run, change it to start over",
    )
    command.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    command.add_argument(
        "--stop-after",
        choices=TABLES,
        metavar="TABLE",
        help="stop once this table is written",
    )
    for field in fields(CampaignSettings):
        kwargs = (
            {"action": "store_true"}
            if isinstance(field.default, bool)
            else {"type": type(field.default)}
        )
        command.add_argument(
            f"--{field.name.replace('_', '-')}", default=field.default, **kwargs
        )

    command = commands.add_parser("run", parents=[source], help="run one job")
    command.set_defaults(action=_run)
    command.add_argument("job", choices=JOBS, metavar="JOB")
    command.add_argument(
        "--target",
        help="where a job that stores tables keeps them (default: a scratch folder)",
    )
    command.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )

    command = commands.add_parser(
        "preview", parents=[target], help="show a stored table's first rows"
    )
    command.set_defaults(action=_preview)
    command.add_argument("table")
    command.add_argument("--order-by", nargs="+", default=[], metavar="COLUMN")
    command.add_argument("--rows", type=int, default=5)

    command = commands.add_parser(
        "load",
        parents=[source, target],
        help="merge a batch of rentals into stored tables",
    )
    command.set_defaults(action=_load)
    command.add_argument(
        "--batch", required=True, help="Parquet files of the newly arrived rentals"
    )
    command.add_argument(
        "--batch-id",
        required=True,
        type=int,
        help="rising number; a repeated batch changes nothing",
    )

    command = commands.add_parser(
        "launch",
        parents=[source],
        help="log who is mailed on a day and who is held back",
    )
    command.set_defaults(action=_launch)
    command.add_argument(
        "--log",
        required=True,
        help="folder of the campaign log; a logged day never changes",
    )
    command.add_argument("--campaign-date", required=True, type=date.fromisoformat)

    command = commands.add_parser(
        "uplift",
        parents=[source],
        help="measure logged campaigns against their controls",
    )
    command.set_defaults(action=_uplift)
    command.add_argument("--log", required=True, help="folder of the campaign log")
    command.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )

    command = commands.add_parser(
        "stream",
        parents=[source, target],
        help="keep a table current from a feed folder",
    )
    command.set_defaults(action=_stream)
    command.add_argument("table", choices=LIVE_TABLES)
    command.add_argument(
        "--feed", required=True, help="folder that files of rentals arrive in"
    )
    command.add_argument(
        "--every",
        help='poll at this interval, e.g. "1 minute" (default: catch up and stop)',
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--campaign", help="for offer_conversions: the target of the campaign's rebuild"
    )
    command.add_argument(
        "--campaign-date",
        type=date.fromisoformat,
        help="for offer_conversions: the day it was sent",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_job_list())
        return 0
    try:
        args.action(build_session(f"reelreach {args.command}"), args)
    except (BatchError, SourceError, StageOrderError, UsageError) as error:
        print(f"reelreach: {error}", file=sys.stderr)
        return 1
    return 0
