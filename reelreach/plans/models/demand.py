"""Daily demand forecast per genre, the baseline for measuring a campaign's effect."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count_distinct,
    date_add,
    date_diff,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    sin,
)

from reelreach.plans import relations
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop

# Half-life of the exponential decay that weights past days when estimating a genre's current level.
HALF_LIFE_DAYS = 90
# At this scale the ridge penalty keeps trend and seasonality near zero until months of history support them.
SLOW_TERM_SCALE = 0.2
YEAR_DAYS = 365.25


def genre_demand_forecast(
    spark: SparkSession,
    source: str,
    campaign_date: date = relations.CAMPAIGN_DATE,
    days: int = 28,
) -> DataFrame:
    """Forecast each genre's daily rentals for ``days`` days from the campaign date, using the history before it."""
    history = relations.snapshot_before(Shop(spark, source), campaign_date)
    demand = (
        relations.film_rentals(history)
        .join(relations.film_genres(history), "film_id")
        .groupBy(
            "movie_genre",
            date_diff(col("rental_date").cast("date"), lit(campaign_date)).alias("day"),
        )
        .agg(count_distinct("rental_id").alias("rentals"))
    )
    predictions = forecast(materialize(demand, "demand"), days)
    return predictions.select(
        "movie_genre",
        date_add(lit(campaign_date), "day").alias("rental_day"),
        "forecast",
    )


def forecast(demand: DataFrame, days: int) -> DataFrame:
    """Forecast days 0 to ``days - 1`` from a ``movie_genre, day, rentals`` history with negative day offsets.

    A small genre's counts are too noisy to estimate seasonality, so all genres share one Poisson model
    of total rentals by weekday, season and trend, regularised to suit a history of any length.
    Each genre's forecast is its recent share of that total.
    """
    day = col("day")
    first_day, last_day = demand.agg(F.min(day), F.max(day)).first()
    if first_day is None:
        return demand.select("movie_genre", "day", lit(0.0).alias("forecast"))
    # Zero-fill missing days from the first rental onwards, but only in weeks with at least one rental.
    weeks = demand.select(floor(day / 7).cast("int").alias("week")).distinct()
    calendar = weeks.select(
        explode(sequence(col("week") * 7, col("week") * 7 + 6)).alias("day")
    )
    totals = (
        calendar.join(demand, "day", "left")
        .groupBy("day")
        .agg(F.sum("rentals").alias("rentals"))
        .fillna(0)
    )
    totals = materialize(totals.filter(day >= first_day), "daily-totals")
    num_training_days = totals.count()

    terms = [(pmod(day, lit(7)) == weekday).cast("double") for weekday in range(7)]
    years = day / YEAR_DAYS
    terms += [
        SLOW_TERM_SCALE * term
        for term in (years, sin(years * math.tau), cos(years * math.tau))
    ]
    features = array_to_vector(array(*terms))
    poisson = GeneralizedLinearRegression(
        family="poisson", labelCol="rentals", regParam=0.1 / num_training_days, tol=1e-4
    )
    model = poisson.fit(totals.withColumn("features", features))

    def predict_totals(df: DataFrame) -> DataFrame:
        return model.transform(df.withColumn("features", features))

    last_day = totals.agg(F.max(day)).first()[0]
    weight = F.pow(2, (day - last_day) / HALF_LIFE_DAYS)
    weighted_total = (
        predict_totals(totals).agg(F.sum(weight * col("prediction"))).first()[0]
    )
    future_totals = (
        predict_totals(demand.sparkSession.range(days, numPartitions=1).toDF("day"))
        .select("prediction")
        .collect()
    )
    shares = demand.groupBy("movie_genre").agg(
        (F.sum(weight * col("rentals")) / weighted_total).alias("share")
    )
    by_day = shares.select(
        "*",
        posexplode(lit([row.prediction for row in future_totals])).alias(
            "day", "total"
        ),
    )
    return by_day.select(
        "movie_genre", "day", F.round(col("share") * col("total"), 4).alias("forecast")
    )
