"""Test skew handling via the Spark event log when one inventory item (and its film) has a third of all rentals."""

from __future__ import annotations

import json
import random
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest

from tests import shops

RENTALS = 60_000
JOBS = ["stream_top_category", "stream_top_actors", "final_output"]


@pytest.fixture(scope="module")
def events(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("hot")
    rng = random.Random(0)
    tables = {
        "inventory": [
            (inventory_id, inventory_id // 2) for inventory_id in range(2000)
        ],
        "film": [(film, f"FILM {film}") for film in range(1000)],
        "category": [(genre, f"Genre {genre}") for genre in range(50)],
        "film_category": [(film, film % 50) for film in range(1000)],
        "actor": [(actor, "ANN", f"NO {actor}") for actor in range(200)],
        "film_actor": [(film, film % 200) for film in range(1000)],
    }
    (base_dir / "shop/rental.parquet").mkdir(parents=True)
    for name, rows in tables.items():
        shops.write_table(base_dir / f"shop/{name}.parquet", name, rows)
    rental_rows = shops.make_rental_rows(
        *[
            (rng.randrange(1500), n % 3 and rng.randrange(2000), None)
            for n in range(RENTALS)
        ]
    )
    for part in range(8):
        shops.write_table(
            base_dir / f"shop/rental.parquet/{part}.parquet",
            "rental",
            rental_rows[part::8],
        )
    command = [
        sys.executable,
        "-m",
        "tests.skewed_run",
        str(base_dir / "shop"),
        str(base_dir),
        *JOBS,
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=900)
    return [
        json.loads(line)
        for line in next(base_dir.glob("local-*")).read_text().splitlines()
    ]


def get_job_start_events(events, name):
    return [
        e
        for e in events
        if e["Event"] == "SparkListenerJobStart"
        and e["Properties"].get("job.name") == name
    ]


@pytest.mark.parametrize("name", JOBS)
def test_hot_key_does_not_skew_shuffle_reads(events, name):
    stage_ids = {
        stage
        for job in get_job_start_events(events, name)
        for stage in job["Stage IDs"]
    }
    records_read = defaultdict(list)
    for event in events:
        if (
            event["Event"] == "SparkListenerTaskEnd"
            and event["Stage ID"] in stage_ids
            and "Task Metrics" in event
        ):
            records_read[event["Stage ID"]].append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
    assert max(map(sum, records_read.values())) >= RENTALS
    assert max(map(max, records_read.values())) < RENTALS / 5


def test_final_output_scans_rentals_twice_and_builds_actor_offers_from_distinct_pairs(
    events,
):
    def get_scanned_tables(node):
        node_tables = (
            [Path(node["metadata"]["Location"].rstrip("]")).name]
            if "Location" in node["metadata"]
            else []
        )
        return node_tables + [
            table for child in node["children"] for table in get_scanned_tables(child)
        ]

    execution_ids = {
        job["Properties"].get("spark.sql.execution.id")
        for job in get_job_start_events(events, "final_output")
    }
    start_events = [
        e
        for e in events
        if e["Event"].endswith("SQLExecutionStart")
        and str(e["executionId"]) in execution_ids
    ]
    tables_per_plan = [
        get_scanned_tables(event["sparkPlanInfo"]) for event in start_events
    ]
    assert sum(tables.count("rental.parquet") for tables in tables_per_plan) == 2
    assert any(
        {"top_actors", "actor_film_exclusions"} <= set(tables)
        for tables in tables_per_plan
    )
    assert not any(
        {"top_actors", "movie_table"} <= set(tables) for tables in tables_per_plan
    )
