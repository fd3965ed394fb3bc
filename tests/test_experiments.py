"""Test that campaign uplift is measured against the control group logged at launch."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from reelreach.plans.delivery.experiment import campaign_uplift, log_campaign
from reelreach.sources.shop import Shop
from tests import shops
from tests.comparing import sorted_rows


def test_recovers_known_uplift_when_late_arriving_rentals_change_audience(
    spark, tmp_path
):
    campaign_date = date(2025, 6, 1)
    log_path = str(tmp_path / "log")
    may = datetime(2025, 5, 1)
    june = datetime(2025, 6, 9)
    # Customers with IDs of 60 and above have only one genre, so they receive no message.
    rentals = [
        (customer, inventory_id, may)
        for customer in range(70)
        for inventory_id in (104, 105, 108)[: 3 if customer < 60 else 1]
    ]

    def write_source(name, rental_rows):
        return shops.write_shop(
            tmp_path / name, **{**shops.CORNER_CASE_TABLES, "rental": rental_rows}
        )

    rentals += [(None, inventory_id, may) for inventory_id in range(101, 112)]
    log_entries = sorted_rows(
        log_campaign(
            Shop(spark, write_source("launch", shops.make_rental_rows(*rentals))),
            log_path,
            campaign_date,
        )
    )
    treatment_ids = [
        customer for _, customer, in_control, _ in log_entries if not in_control
    ]
    assert sorted(entry[1] for entry in log_entries) == list(range(60))
    assert len(treatment_ids) == 54

    rentals += [
        (customer, 101, june)
        for customer in [*range(70), *treatment_ids, *treatment_ids]
    ]
    rentals += [
        (customer, inventory_id, may)
        for customer in range(100, 117)
        for inventory_id in (104, 105, 108)
    ]
    updated_source = write_source(
        "later", shops.make_rental_rows(*rentals, (0, 101, datetime(2025, 7, 1)))
    )
    assert (
        sorted_rows(log_campaign(Shop(spark, updated_source), log_path, campaign_date))
        == log_entries
    )
    uplift_df = (
        campaign_uplift(spark, updated_source, log_path)
        .filter(col("campaign_date") == campaign_date)
        .drop("campaign_date")
    )
    assert sorted_rows(uplift_df) == [("Classics", 54, 6, 3, 1, 2, pytest.approx(0))]
