"""Validate jobs that have no single expected output, using brute-force queries or held-out rentals.

Each check takes the source directory and the job's result. Model quality checks run only when the
dataset is large enough to train on.
"""

from __future__ import annotations

import duckdb
from pyspark.sql import DataFrame

from tests.comparing import connect_duckdb

MIN_TRAINING_SIZE = 1000

_TRAIN_TEST_SPLIT_SQL = """
    CREATE TABLE past AS SELECT DISTINCT customer_id, film_id FROM checkouts WHERE rental_date < '2025-10-01';
    CREATE TABLE later AS SELECT DISTINCT customer_id, film_id FROM checkouts WHERE rental_date >= '2025-10-01';
"""


def _fetch_scalar(db: duckdb.DuckDBPyConnection, query: str):
    return db.sql(query).fetchall()[0][0]


def _assert_no_rows(db: duckdb.DuckDBPyConnection, *queries: str) -> None:
    for query in queries:
        violations = db.sql(query).limit(3).fetchall()
        assert not violations, f"{query} found {violations}"


def _assert_queries_equal(db: duckdb.DuckDBPyConnection, left: str, right: str) -> None:
    _assert_no_rows(
        db, f"({left}) EXCEPT ALL ({right})", f"({right}) EXCEPT ALL ({left})"
    )


def _assert_valid_rankings(
    db: duckdb.DuckDBPyConnection, group_col: str, item_col: str, score_col: str
) -> None:
    """Assert that each group has consecutive positions from 1, unique items and finite, non-increasing scores."""
    window = f"OVER (PARTITION BY {group_col} ORDER BY position)"
    _assert_no_rows(
        db,
        f"FROM result QUALIFY position <> row_number() {window} OR {score_col} > lag({score_col}) {window}",
        f"FROM result WHERE isfinite({score_col}) IS NOT TRUE",
        f"SELECT {group_col} FROM result GROUP BY {group_col}, {item_col} HAVING count(*) > 1",
    )


def campaign_control_group(source: str, result: DataFrame) -> None:
    db = connect_duckdb(source, "top_category", result=result)
    _assert_queries_equal(
        db,
        "SELECT customer_id, first_genre FROM result WHERE in_control IS NOT NULL",
        "SELECT customer_id, movie_genre FROM top_category WHERE genre_rank = 1 AND customer_id IS NOT NULL",
    )
    _assert_no_rows(
        db,
        "SELECT first_genre FROM result GROUP BY ALL HAVING abs(count_if(in_control) - count(*) / 10) >= 1",
    )


def approx_hit_films(source: str, result: DataFrame) -> None:
    _assert_no_rows(
        connect_duckdb(source, "exact_film_shares", result=result),
        "FROM exact_film_shares ANTI JOIN result USING (film_id) WHERE 1000 * rentals >= all_rentals",
        """FROM result r LEFT JOIN exact_film_shares e USING (film_id)
           WHERE e.rentals IS NULL OR 2000 * e.rentals < all_rentals
              OR r.rentals - e.rentals NOT BETWEEN 0 AND all_rentals / 4000""",
        "SELECT film_id FROM result GROUP BY ALL HAVING count(*) > 1",
    )


def approx_genre_reach(source: str, result: DataFrame) -> None:
    db = connect_duckdb(source, "exact_genre_reach", result=result)
    _assert_queries_equal(
        db,
        "SELECT * EXCLUDE (customers) FROM result",
        "SELECT * EXCLUDE (customers) FROM exact_genre_reach",
    )
    _assert_no_rows(
        db,
        """FROM result r JOIN exact_genre_reach e
           ON r.movie_genre = e.movie_genre AND r.rental_month IS NOT DISTINCT FROM e.rental_month
           WHERE abs(r.customers - e.customers) > 0.05 * e.customers""",
    )


def approx_genre_thresholds(source: str, result: DataFrame) -> None:
    db = connect_duckdb(source, "genre_count", result=result)
    db.execute(
        "CREATE TABLE counts AS FROM genre_count WHERE customer_id IS NOT NULL AND movie_genre IS NOT NULL"
    )
    _assert_queries_equal(
        db,
        "SELECT movie_genre, top_percent, customers FROM result",
        "SELECT movie_genre, unnest([1, 5, 10, 25, 50]), count(*) FROM counts GROUP BY movie_genre",
    )
    _assert_no_rows(
        db,
        """SELECT movie_genre, top_percent FROM result JOIN counts USING (movie_genre) GROUP BY ALL
           HAVING avg((total_rent < threshold)::INT) > 1.005 - top_percent / 100
               OR avg((total_rent <= threshold)::INT) < 0.995 - top_percent / 100
               OR NOT bool_or(total_rent = threshold)""",
        "FROM result QUALIFY threshold > lag(threshold) OVER (PARTITION BY movie_genre ORDER BY top_percent)",
    )


def stock_limited_offers(source: str, result: DataFrame) -> None:
    db = connect_duckdb(
        source, "top_category", "film_genres", "seen_films", result=result
    )
    db.execute("""
        CREATE VIEW suits AS
        SELECT customer_id, film_id, movie_genre
        FROM top_category JOIN film_genres USING (movie_genre) ANTI JOIN seen_films USING (customer_id, film_id)
        WHERE genre_rank = 1 AND customer_id IS NOT NULL;
        CREATE TABLE spare AS
        SELECT film_id, sum(n) AS copies
        FROM (SELECT film_id, 1 AS n FROM inventory UNION ALL SELECT film_id, -1 FROM result) GROUP BY ALL;
        CREATE TABLE served AS SELECT customer_id, count(*) AS offers FROM result GROUP BY ALL;
    """)
    _assert_no_rows(
        db,
        "FROM result ANTI JOIN suits USING (customer_id, film_id, movie_genre)",
        "SELECT customer_id, film_id FROM result GROUP BY ALL HAVING count(*) > 1",
        "FROM spare WHERE copies < 0",
        "FROM served WHERE offers > 3",
        """FROM suits JOIN spare USING (film_id) LEFT JOIN served USING (customer_id)
           ANTI JOIN result USING (customer_id, film_id)
           WHERE copies > 0 AND coalesce(offers, 0) < 3""",
    )


def random_walk_recommendations(source: str, result: DataFrame) -> None:
    db = connect_duckdb(source, "seen_films", result=result)
    _assert_valid_rankings(db, "customer_id", "film_id", "visits")
    _assert_no_rows(
        db,
        "FROM result SEMI JOIN seen_films USING (customer_id, film_id)",
        "FROM result ANTI JOIN seen_films USING (customer_id)",
        "FROM result ANTI JOIN film USING (film_id)",
        "FROM result WHERE position > 10 OR visits < 1",
    )


def learned_film_recommendations(
    source: str, result: DataFrame
) -> dict[str, float] | None:
    db = connect_duckdb(source, "checkouts", result=result)
    db.execute(_TRAIN_TEST_SPLIT_SQL)
    db.execute("""
        CREATE TABLE popular AS
        SELECT customer_id, film_id
        FROM (SELECT customer_id, unnest(range(1, count(*) + 11)) AS place FROM past GROUP BY customer_id)
        JOIN (SELECT film_id, row_number() OVER (ORDER BY count(*) DESC, film_id) AS place FROM past GROUP BY film_id)
            USING (place)
        ANTI JOIN past USING (customer_id, film_id)
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY place) <= 10
    """)
    _assert_valid_rankings(db, "customer_id", "film_id", "score")
    _assert_queries_equal(
        db, "SELECT customer_id FROM result", "SELECT customer_id FROM popular"
    )
    _assert_no_rows(
        db,
        "FROM result SEMI JOIN past USING (customer_id, film_id)",
        "FROM result ANTI JOIN past USING (film_id)",
    )
    if (
        _fetch_scalar(db, "SELECT count(DISTINCT customer_id) FROM past")
        < MIN_TRAINING_SIZE
    ):
        return None
    metrics_sql = """SELECT count(later.film_id), count(DISTINCT offer.film_id)
                 FROM {} offer LEFT JOIN later USING (customer_id, film_id)"""
    [(hits, coverage)] = db.sql(metrics_sql.format("result")).fetchall()
    [(baseline_hits, baseline_coverage)] = db.sql(
        metrics_sql.format("popular")
    ).fetchall()
    assert hits > baseline_hits
    assert coverage >= 3 * baseline_coverage
    return {
        "hits_against_popular": hits / baseline_hits,
        "films_against_popular": coverage / baseline_coverage,
    }


def learned_similar_films(source: str, result: DataFrame) -> dict[str, float] | None:
    db = connect_duckdb(source, "seen_films", result=result)
    db.execute("""
        CREATE TABLE known AS
        SELECT film_id, list_sort(list_distinct(list(category_id))) AS categories
        FROM (SELECT film_id FROM seen_films GROUP BY ALL HAVING count(*) >= 5) LEFT JOIN film_category USING (film_id)
        GROUP BY film_id
    """)
    film_count = _fetch_scalar(db, "SELECT count(*) FROM known")
    _assert_valid_rankings(db, "film_id", "other_film_id", "similarity")
    _assert_queries_equal(
        db,
        "SELECT film_id FROM result",
        f"SELECT film_id FROM known, range({min(5, film_count - 1)})",
    )
    _assert_no_rows(
        db,
        "FROM result WHERE film_id = other_film_id OR other_film_id NOT IN (SELECT film_id FROM known)",
    )
    if film_count < MIN_TRAINING_SIZE:
        return None
    category_match_rate = _fetch_scalar(
        db,
        """SELECT avg(list_has_any(a.categories, b.categories)::INT)
           FROM result JOIN known a USING (film_id) JOIN known b ON b.film_id = other_film_id""",
    )
    random_match_rate = _fetch_scalar(
        db,
        """WITH mixes AS (SELECT categories, count(*) AS n FROM known GROUP BY ALL)
           SELECT sum(list_has_any(a.categories, b.categories)::INT * a.n * b.n) / sum(a.n * b.n)
           FROM mixes a, mixes b""",
    )
    assert category_match_rate >= 3 * random_match_rate
    return {"shared_category_against_chance": category_match_rate / random_match_rate}


def taste_clusters(source: str, result: DataFrame) -> dict[str, float] | None:
    db = connect_duckdb(source, "genre_count", result=result)
    db.execute("""
        CREATE TABLE counts AS FROM genre_count WHERE customer_id IS NOT NULL AND movie_genre IS NOT NULL;
        CREATE TABLE shares AS
        SELECT *, coalesce(total_rent, 0) / sum(total_rent) OVER (PARTITION BY customer_id) AS share
        FROM result CROSS JOIN (SELECT DISTINCT movie_genre FROM counts)
        LEFT JOIN counts USING (customer_id, movie_genre);
        CREATE TABLE gaps AS
        SELECT customer_id, distance,
               share - avg(share) OVER (PARTITION BY segment, movie_genre) AS from_segment,
               share - avg(share) OVER (PARTITION BY movie_genre) AS from_everybody
        FROM shares;
    """)
    _assert_queries_equal(
        db, "SELECT customer_id FROM result", "SELECT DISTINCT customer_id FROM counts"
    )
    _assert_no_rows(
        db,
        "FROM result WHERE (segment BETWEEN 0 AND 7) IS NOT TRUE",
        "SELECT customer_id, distance FROM gaps GROUP BY ALL HAVING abs(sum(from_segment ** 2) - distance) > 1e-9",
    )
    if _fetch_scalar(db, "SELECT count(*) FROM result") < MIN_TRAINING_SIZE:
        return None
    unexplained_variance_ratio = _fetch_scalar(
        db, "SELECT sum(from_segment ** 2) / sum(from_everybody ** 2) FROM gaps"
    )
    assert _fetch_scalar(db, "SELECT count(DISTINCT segment) FROM result") == 8
    assert unexplained_variance_ratio <= 0.8
    return {"remaining_spread": unexplained_variance_ratio}


def lapse_prediction(source: str, result: DataFrame) -> dict[str, float] | None:
    db = connect_duckdb(source, result=result)
    _assert_queries_equal(
        db,
        "SELECT customer_id, last_rental FROM result WHERE lapse_probability BETWEEN 0 AND 1",
        """SELECT customer_id, max(rental_date) FROM rental
           WHERE rental_date < '2025-10-01' AND customer_id IS NOT NULL GROUP BY ALL""",
    )
    if _fetch_scalar(db, "SELECT count(*) FROM result") < MIN_TRAINING_SIZE:
        return None
    outcomes = db.sql("""
        SELECT lapse_probability AS chance, NOT EXISTS (
            FROM rental r
            WHERE r.customer_id = result.customer_id AND rental_date >= '2025-10-01' AND rental_date < '2025-12-30'
        ) AS lapsed
        FROM result
    """).df()
    lapsed_count = outcomes.lapsed.sum()
    retained_count = (~outcomes.lapsed).sum()
    roc_auc = (
        outcomes.chance.rank()[outcomes.lapsed].mean() - (lapsed_count + 1) / 2
    ) / retained_count
    relative_brier_score = (
        (outcomes.chance - outcomes.lapsed) ** 2
    ).mean() / outcomes.lapsed.var(ddof=0)
    assert roc_auc >= 0.8
    assert relative_brier_score < 1
    return {"area_under_curve": roc_auc, "error_against_constant": relative_brier_score}


def missing_genre_prediction(source: str, result: DataFrame) -> dict[str, float] | None:
    db = connect_duckdb(source, "film_genres", result=result)
    _assert_queries_equal(
        db,
        "SELECT film_id, has_genre FROM result WHERE confidence BETWEEN 0 AND 1",
        "SELECT film_id, film_id IN (SELECT film_id FROM film_genres) FROM film",
    )
    _assert_no_rows(
        db,
        "FROM result ANTI JOIN film_genres ON predicted_genre = movie_genre WHERE EXISTS (FROM film_genres)",
    )
    if (
        _fetch_scalar(db, "SELECT count(*) FROM result WHERE has_genre")
        < MIN_TRAINING_SIZE
    ):
        return None
    accuracy = _fetch_scalar(
        db,
        """SELECT count(movie_genre) / count(*)
           FROM result r LEFT JOIN film_genres g ON g.film_id = r.film_id AND movie_genre = predicted_genre
           WHERE has_genre""",
    )
    assert accuracy >= 0.5
    return {"accuracy": accuracy}


def genre_demand_forecast(source: str, result: DataFrame) -> dict[str, float] | None:
    db = connect_duckdb(source, "film_rentals", "film_genres", result=result)
    db.execute("""
        CREATE TABLE demand AS
        SELECT movie_genre, rental_date::DATE AS rental_day, count(DISTINCT rental_id) AS rentals
        FROM film_rentals JOIN film_genres USING (film_id) GROUP BY ALL;
        CREATE TABLE flat AS
        SELECT movie_genre, sum(if(rental_day >= '2025-09-03', rentals, 0)) / 28 AS recent_mean
        FROM demand WHERE rental_day < '2025-10-01' GROUP BY ALL;
    """)
    _assert_queries_equal(
        db,
        "SELECT movie_genre, rental_day FROM result WHERE isfinite(forecast) AND forecast >= 0",
        "SELECT movie_genre, DATE '2025-10-01' + unnest(range(28))::INT FROM flat",
    )
    if _fetch_scalar(db, "SELECT count(*) FROM rental") < 50 * MIN_TRAINING_SIZE:
        return None
    relative_mse = _fetch_scalar(
        db,
        """SELECT sum((forecast - coalesce(rentals, 0)) ** 2) / sum((recent_mean - coalesce(rentals, 0)) ** 2)
           FROM result JOIN flat USING (movie_genre) LEFT JOIN demand USING (movie_genre, rental_day)""",
    )
    assert relative_mse < 1
    return {"error_against_flat": relative_mse}


CHECKS = {
    check.__name__: check
    for check in (
        campaign_control_group,
        approx_hit_films,
        approx_genre_reach,
        approx_genre_thresholds,
        stock_limited_offers,
        random_walk_recommendations,
        learned_film_recommendations,
        learned_similar_films,
        taste_clusters,
        lapse_prediction,
        missing_genre_prediction,
        genre_demand_forecast,
    )
}
