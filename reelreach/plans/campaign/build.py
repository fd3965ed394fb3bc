"""Dependency graph and orchestration for building and writing the campaign's thirteen tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelreach.plans.campaign import actors, genres, messages
from reelreach.plans.campaign.settings import DEFAULTS, CampaignSettings
from reelreach.session import narrow_rows, submit
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop
from reelreach.sources.table_store import TableStore

STAGES = {
    "genre": [
        "movie_table",
        "genre_count",
        "top_category",
        "movie_recommendations",
        "category_percentile",
        "first_category_insights",
        "second_category_insights",
    ],
    "actor": [
        "actor_info",
        "top_actors",
        "actor_film_exclusions",
        "actor_film_counts",
        "actor_recommendations",
    ],
    "campaign": ["final_output"],
}
TABLES = [name for names in STAGES.values() for name in names]


class Step(NamedTuple):
    """A step producing a table or ranking: ``build`` is called with upstream results, the shop or the settings."""

    build: Callable[..., Any]
    inputs: Sequence[str]


STEPS = {
    "movie_table": Step(genres.movie_table, ["shop", "settings"]),
    "genre_count": Step(genres.genre_count, ["movie_table"]),
    "top_category": Step(genres.top_category, ["genre_count", "settings"]),
    "genre_chart": Step(genres.genre_chart, ["movie_table", "shop", "settings"]),
    "movie_recommendations": Step(
        genres.movie_recommendations,
        ["genre_chart", "movie_table", "top_category", "settings"],
    ),
    "category_percentile": Step(
        genres.category_percentile, ["genre_count", "top_category", "settings"]
    ),
    "first_category_insights": Step(
        genres.first_category_insights, ["genre_count", "category_percentile"]
    ),
    "second_category_insights": Step(genres.second_category_insights, ["genre_count"]),
    "actor_info": Step(actors.actor_info, ["shop"]),
    "top_actors": Step(actors.top_actors, ["shop"]),
    "skipped_films": Step(
        actors.skipped_films, ["movie_table", "movie_recommendations"]
    ),
    "actor_film_exclusions": Step(actors.actor_film_exclusions, ["skipped_films"]),
    "actor_film_counts": Step(actors.actor_film_counts, ["shop"]),
    "actor_chart": Step(actors.actor_chart, ["actor_film_counts"]),
    "actor_recommendations": Step(
        actors.actor_recommendations,
        ["actor_chart", "top_actors", "skipped_films", "settings"],
    ),
    "final_output": Step(
        messages.final_output,
        [
            "first_category_insights",
            "second_category_insights",
            "top_actors",
            "movie_recommendations",
            "actor_recommendations",
            "settings",
        ],
    ),
}
STEPS["mailing_list"] = STEPS["final_output"]._replace(build=messages.mailing_list)
# When a run already materializes these inputs, reuse them instead of joining or ranking the rentals again.
STEPS_FROM_FACTS = {
    "genre_count": Step(genres.genre_count_from_facts, ["movie_table"]),
    "second_category_insights": Step(
        genres.second_category_insights, ["genre_count", "top_category"]
    ),
    "actor_info": Step(actors.actor_info_from_facts, ["movie_table", "shop"]),
    "top_actors": Step(actors.top_actors_from_facts, ["actor_info", "shop"]),
    "actor_film_counts": Step(
        actors.actor_film_counts_from_facts, ["movie_table", "shop"]
    ),
    "actor_recommendations": Step(
        actors.actor_recommendations,
        ["actor_chart", "top_actors", "actor_film_exclusions", "settings"],
    ),
}
# A single step scans each of these more than once.
_SCANNED_REPEATEDLY = {
    "top_category",
    "category_percentile",
    "top_actors",
    "movie_recommendations",
}


class StageOrderError(RuntimeError):
    """Raised when a stage is started before the run has written its upstream tables."""


def build_tables(
    shop: Shop,
    names: Sequence[str],
    target: str | None = None,
    settings: CampaignSettings = DEFAULTS,
    **stored: DataFrame,
) -> dict[str, DataFrame]:
    """Build the named tables, overwrite them in ``target`` and return the written tables.

    Intermediate tables that are read more than once are materialized in a scratch directory to avoid
    recomputation. The rest stay lazy and are pruned to what their only consumer needs. Pass already
    materialized intermediates by name in ``stored`` to skip rebuilding them. A requested step that is
    not in `TABLES` is returned without being written.
    """
    steps = _resolve_steps(names, available=stored)
    consumer_counts = Counter(dep for step in steps.values() for dep in step.inputs)
    if (
        "movie_table" in steps
        and "movie_table" not in names
        and consumer_counts["movie_table"] > 1
    ):
        steps["movie_table"] = steps["movie_table"]._replace(
            build=genres.untitled_facts
        )
    store = TableStore(shop.spark, target)

    def save_if_needed(name: str, df: DataFrame) -> DataFrame:
        if name in names:
            return store.write(name, df)
        return (
            materialize(df, name)
            if consumer_counts[name] > 1 or name in _SCANNED_REPEATEDLY
            else df
        )

    results = _run_steps(
        steps, {"shop": shop, "settings": settings, **stored}, save_if_needed
    )
    return {name: results[name] for name in names}


def rebuild(
    spark: SparkSession,
    source: str,
    target: str,
    run_id: str,
    stages: Collection[str] = tuple(STAGES),
    stop_after: str | None = None,
    settings: CampaignSettings = DEFAULTS,
) -> list[str]:
    """Rebuild the campaign tables in ``target`` and return the names of the tables written.

    Tables already completed with the same ``run_id`` and settings are skipped, so calling again resumes
    an interrupted run. Stale or partially written tables are overwritten.
    Use a new ``run_id`` whenever the source tables have changed.

    ``stages`` selects the stages to run; they read the output of the run's earlier stages. ``stop_after``
    ends the run once that table and those before it are written.
    """
    if unknown_stages := sorted(set(stages) - set(STAGES)):
        raise ValueError(f"unknown stages {unknown_stages}; choose from {list(STAGES)}")
    if stop_after is not None and stop_after not in TABLES:
        raise ValueError(f"unknown table {stop_after!r}; choose from {TABLES}")
    shop = Shop(spark, source)
    shop.check_schemas()
    store = TableStore(spark, target)
    run_fingerprint = f"{run_id} {settings}"

    completed = {name for name in TABLES if store.has(name, run_fingerprint)}
    pending = {name for stage in stages for name in STAGES[stage]} - completed
    to_write = [
        name
        for name in TABLES[: TABLES.index(stop_after or TABLES[-1]) + 1]
        if name in pending
    ]
    steps = _resolve_steps(to_write, available=completed)
    if missing := [name for name in steps if name in TABLES and name not in to_write]:
        raise StageOrderError(
            f"run {run_id!r} has not stored {', '.join(missing)} yet; run the earlier stages first"
        )

    to_read = completed.intersection(
        dep for step in steps.values() for dep in step.inputs
    )
    inputs = {
        "shop": shop,
        "settings": settings,
        **{name: store.read(name) for name in to_read},
    }
    _run_steps(steps, inputs, lambda name, df: store.write(name, df, run_fingerprint))
    return to_write


def _resolve_steps(
    names: Collection[str], available: Collection[str] = ()
) -> dict[str, Step]:
    """Return the named steps and any dependencies not already ``available``, in topological order."""
    required = set(names)
    for name in reversed(STEPS):
        if name in required:
            required.update(set(STEPS[name].inputs).difference(available))
    usable_inputs = {"shop", "settings", *required, *available}
    # Avoid materializing the fact table just to compute the counts.
    if "genre_chart" not in required and "movie_table" not in {*names, *available}:
        usable_inputs.discard("movie_table")
    overrides = {
        name: step
        for name, step in STEPS_FROM_FACTS.items()
        if usable_inputs.issuperset(step.inputs)
    }
    return {
        name: overrides.get(name, step)
        for name, step in STEPS.items()
        if name in required
    }


def _run_steps(
    steps: Mapping[str, Step],
    inputs: Mapping[str, Any],
    save_table: Callable[[str, DataFrame], DataFrame],
) -> dict[str, Any]:
    """Run each step as soon as its inputs are ready, so independent branches use the cluster concurrently."""
    futures: dict[str, Future] = {}

    def run_step(name: str) -> Any:
        step = steps[name]
        result = step.build(
            *[
                inputs[dep] if dep in inputs else futures[dep].result()
                for dep in step.inputs
            ]
        )
        return save_table(name, result) if name in TABLES else result

    with narrow_rows(inputs["shop"].spark), ThreadPoolExecutor(len(STEPS)) as pool:
        for name in steps:
            futures[name] = submit(pool, inputs["shop"].spark, run_step, name)
        return {name: future.result() for name, future in futures.items()}
