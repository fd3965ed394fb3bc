"""Control group assignment and campaign uplift measurement."""

from __future__ import annotations

import random
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    date_diff,
    desc,
    greatest,
    lit,
    min_by,
    sqrt,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from reelreach.operators.ranking import number_rows, top_k_per_group
from reelreach.plans.campaign import genres
from reelreach.plans.campaign.build import build_tables
from reelreach.plans.maintenance.arrivals import old_and_new
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop
from reelreach.sources.table_store import TableStore

# Each day has its own range of message IDs, so a launch does not have to read the log.
_MESSAGES_PER_DAY = 10**12


def _assign_control_group(audience: DataFrame, seed: int, one_in: int) -> DataFrame:
    """Add ``position`` and ``in_control``, which is true for one in ``one_in`` customers per ``first_genre``.

    Uses systematic sampling: customers are sorted by genre, then by a seeded hash, and every ``one_in``-th
    is selected from a random offset. This meets each genre's quota to within one customer and gives everyone
    the same selection probability, even in a genre with fewer than ``one_in`` customers. Adding or removing a
    customer shifts the others, so the assignment cannot be reproduced later; `log_campaign` persists it.
    """
    sort_order = {"first_genre": asc, "lot": asc, "customer_id": asc}
    hashed = materialize(
        audience.withColumn("lot", xxhash64(lit(seed), "customer_id")), "audience"
    )
    offset = random.Random(seed).randrange(one_in)
    return (
        number_rows(hashed, sort_order)
        .withColumn("in_control", col("position") % one_in == offset)
        .drop("lot")
    )


def campaign_control_group(
    spark: SparkSession, source: str, seed: int = 0, one_in: int = 10
) -> DataFrame:
    """Assign one in ``one_in`` customers per favourite genre to the control group; deterministic for a given seed."""
    audience = genres.first_genres(Shop(spark, source)).toDF(
        "customer_id", "first_genre"
    )
    return _assign_control_group(audience, seed, one_in).drop("position")


def log_campaign(
    shop: Shop, log: str, campaign_date: date, one_in: int = 10
) -> DataFrame:
    """Write a date's treatment and control assignments to the ``log`` directory and return them.

    The audience is the customers with a campaign row, based on rentals that arrived before ``campaign_date``.
    A logged partition is never rewritten, even if more data has arrived, so a launch is idempotent.
    """
    store = TableStore(shop.spark, log)
    partition = f"campaign_date={campaign_date}"
    if not store.has(partition, "logged"):
        campaign = build_tables(old_and_new(shop, campaign_date)[0], ["final_output"])[
            "final_output"
        ]
        date_ordinal = campaign_date.toordinal()
        assignments = _assign_control_group(
            campaign.select("customer_id", "first_genre").distinct(),
            date_ordinal,
            one_in,
        )
        message_id = (col("position") + date_ordinal * _MESSAGES_PER_DAY).alias(
            "message_id"
        )
        store.write(
            partition,
            assignments.select(message_id, "customer_id", "in_control"),
            "logged",
        )
    return store.read(partition).withColumn("campaign_date", lit(campaign_date))


def campaign_uplift(
    spark: SparkSession, source: str, log: str | None = None, days: int = 30
) -> DataFrame:
    """Compare mean rentals in the treatment and control groups after each logged campaign, by favourite genre.

    Assignments are read from the source's ``campaign_log``, or from a ``log`` written by `log_campaign`. Entries
    with a null customer, date or group are dropped, and only the first entry per customer and date is kept. The
    favourite genre is based on rentals known before the campaign date. An ``uplift`` within about two
    ``standard_error`` of zero is not statistically significant.
    """
    shop = Shop(spark, source)
    keys = ["customer_id", "campaign_date"]
    rentals = genres.rentals_by_genre(shop)
    log_entries = spark.read.parquet(log or f"{source}/campaign_log.parquet").dropna(
        subset=[*keys, "in_control"]
    )
    first_assignment = min_by("in_control", "message_id").alias("in_control")
    assignments = materialize(
        log_entries.groupBy(keys).agg(first_assignment), "entries"
    )

    available_date = greatest("rental_date", "last_update").cast("date")
    genre_counts = (
        rentals.join(assignments, "customer_id")
        .filter(available_date.isNull() | (available_date < col("campaign_date")))
        .groupBy(*keys, col("movie_genre").alias("first_genre"))
        .count()
    )
    favourites = top_k_per_group(
        genre_counts, keys, {"count": desc, "first_genre": desc}, 1
    )
    responses = (
        shop.rental.join(assignments, "customer_id")
        .filter(
            date_diff(col("rental_date").cast("date"), "campaign_date").between(
                0, days - 1
            )
        )
        .groupBy(keys)
        .agg(count_distinct("rental_id").alias("rentals"))
    )
    outcomes = (
        assignments.join(favourites, keys, "left")
        .join(responses, keys, "left")
        .fillna(0, ["rentals"])
    )

    treatment = when(~col("in_control"), col("rentals"))
    control = when(col("in_control"), col("rentals"))
    variances_of_means = [
        try_divide(var_samp(arm), count(arm)) for arm in (treatment, control)
    ]
    return outcomes.groupBy("campaign_date", "first_genre").agg(
        count(treatment).alias("mailed_customers"),
        count(control).alias("control_customers"),
        avg(treatment).alias("mailed_rentals"),
        avg(control).alias("control_rentals"),
        (avg(treatment) - avg(control)).alias("uplift"),
        sqrt(sum(variances_of_means)).alias("standard_error"),
    )
