"""Job registry. Each job takes a SparkSession and the source table directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelreach.plans.affinity import (
    baskets,
    costars,
    shared_audiences,
    similar_customers,
)
from reelreach.plans.campaign import jobs as campaign
from reelreach.plans.delivery import experiment, mailing
from reelreach.plans.insights import audiences, catalog, estimates, tastes
from reelreach.plans.maintenance import (
    campaign_rows,
    genre_counts,
    monthly_facts,
    rentals,
)
from reelreach.plans.models import demand, film_genres, lapses, segments, taste_vectors
from reelreach.plans.offers import backtest, fallback, random_walks, supply
from reelreach.plans.quality import campaign_checks, source_checks
from reelreach.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, list[Job]] = {
    "campaign": [
        campaign.final_output,
        campaign.movie_table,
        campaign.genre_count,
        campaign.top_category,
        campaign.movie_recommendations,
        campaign.category_percentile,
        campaign.first_category_insights,
        campaign.second_category_insights,
        campaign.actor_info,
        campaign.top_actors,
        campaign.actor_film_exclusions,
        campaign.actor_film_counts,
        campaign.actor_recommendations,
        campaign.insight_genre_1,
        campaign.insight_genre_2,
        campaign.insight_actor,
        campaign.wide_category_recommendations,
        campaign.wide_actor_recommendations,
        campaign.top_category_preview,
        campaign.final_output_preview,
        campaign.popular_movie_recommendations,
        campaign.top_category_caseless,
    ],
    "delivery": [
        mailing.campaign_export,
        experiment.campaign_control_group,
        experiment.campaign_uplift,
    ],
    "quality": [
        source_checks.source_validation,
        source_checks.rental_quarantine,
        source_checks.catalog_duplicates,
        campaign_checks.campaign_audit,
        campaign_checks.campaign_dropouts,
    ],
    "insights": [
        tastes.customer_genre_shares,
        tastes.customer_actor_counts,
        tastes.customer_genre_percentiles,
        tastes.top_actors_by_films,
        tastes.favourite_genre_history,
        audiences.genre_average,
        audiences.audience_segments,
        audiences.actor_fan_base,
        audiences.customer_profile,
        audiences.cohort_retention,
        audiences.genre_affinity,
        catalog.title_case,
        catalog.film_popularity,
        catalog.catalog_coverage,
        catalog.monthly_genre_charts,
        catalog.trending_films,
        estimates.approx_genre_reach,
        estimates.approx_genre_thresholds,
        estimates.approx_hit_films,
    ],
    "offers": [
        fallback.fallback_recommendations,
        fallback.completed_offers,
        random_walks.random_walk_recommendations,
        supply.unseen_film_supply,
        supply.recommendation_stock_pressure,
        supply.stock_limited_offers,
        backtest.recommendation_backtest,
    ],
    "affinity": [
        shared_audiences.film_also_rented,
        shared_audiences.also_rented_recommendations,
        shared_audiences.film_collections,
        similar_customers.approx_similar_customers,
        baskets.next_film_transitions,
        baskets.checkout_bundles,
        costars.costar_pairs,
        costars.actor_centrality,
        costars.costar_components,
        costars.costar_distance,
    ],
    "models": [
        taste_vectors.learned_film_recommendations,
        taste_vectors.learned_similar_films,
        segments.taste_clusters,
        lapses.lapse_prediction,
        film_genres.missing_genre_prediction,
        demand.genre_demand_forecast,
    ],
    "maintenance": [
        rentals.rental_upsert,
        genre_counts.genre_count_merge,
        monthly_facts.movie_table_backfill,
        campaign_rows.campaign_refresh,
    ],
    "streaming": [
        streams.stream_movie_table,
        streams.stream_rental_dedup,
        streams.stream_top_category,
        streams.stream_top_actors,
        streams.stream_watched_films,
        streams.stream_genre_trend,
        streams.stream_activity_spells,
        streams.stream_offer_conversions,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}
