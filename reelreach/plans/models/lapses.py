"""Customer churn (lapse) prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    lit,
    log1p,
    sqrt,
    when,
)

from reelreach.plans import relations
from reelreach.sources.scratch import materialize
from reelreach.sources.shop import Shop

# Lookback windows, in days, over which visits are counted in addition to the full history.
RECENT_DAYS = (30, 90, 180)


def _visit_features(as_of: date) -> Column:
    """Aggregate a customer's visit days before ``as_of`` into a feature array, or null if there are none."""
    days_ago = when(col("day") < as_of, date_diff(lit(as_of), "day"))
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    visits = count(days_ago)
    missed_visits = recency * visits / (tenure - recency + RECENT_DAYS[0])
    recent_visits = [count_if(days_ago <= days) for days in RECENT_DAYS]
    log_features = [
        log1p(feature)
        for feature in (recency, tenure, visits, missed_visits, *recent_visits)
    ]
    return when(visits > 0, array(sqrt(recency), *log_features))


def lapse_prediction(
    spark: SparkSession,
    source: str,
    campaign_date: date = relations.CAMPAIGN_DATE,
    days: int = 90,
) -> DataFrame:
    """Estimate each customer's probability of renting nothing for ``days`` days from the campaign date.

    A logistic regression is trained on the last such period in the history, with features as of its start,
    then applied to features as of the campaign date. Both feature sets are computed in a single pass.
    """
    training_cutoff = campaign_date - timedelta(days)
    rentals = relations.snapshot_before(
        Shop(spark, source), campaign_date
    ).rental.filter(col("customer_id").isNotNull())
    visits = rentals.groupBy(
        "customer_id", col("rental_date").cast("date").alias("day")
    ).agg(F.max("rental_date").alias("last_rental"))
    customers = visits.groupBy("customer_id").agg(
        F.max("last_rental").alias("last_rental"),
        _visit_features(campaign_date).alias("habits"),
        _visit_features(training_cutoff).alias("earlier_habits"),
        (F.max("day") < training_cutoff).cast("double").alias("lapsed"),
    )
    customers = materialize(customers, "habits")

    training_data = customers.filter(col("earlier_habits").isNotNull())
    num_examples, num_lapsed = training_data.agg(
        count("*"), count_if(col("lapsed") > 0)
    ).first()
    if 0 < num_lapsed < num_examples:
        # A unit ridge penalty on the summed loss prevents divergence on a small, separable training set.
        logistic = GeneralizedLinearRegression(
            family="binomial", labelCol="lapsed", regParam=1 / num_examples, tol=1e-4
        )
        model = logistic.fit(
            training_data.withColumn("features", array_to_vector("earlier_habits"))
        )
        scored = model.transform(
            customers.withColumn("features", array_to_vector("habits"))
        )
    else:
        scored = customers.withColumn(
            "prediction", lit((num_lapsed + 1) / (num_examples + 2))
        )
    return scored.select(
        "customer_id",
        "last_rental",
        F.round("prediction", 6).alias("lapse_probability"),
    )
