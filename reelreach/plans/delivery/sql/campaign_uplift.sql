-- uses: rentals_by_genre
WITH entries AS (
    SELECT customer_id, campaign_date, arg_min(in_control, message_id) AS in_control
    FROM campaign_log
    WHERE customer_id IS NOT NULL AND campaign_date IS NOT NULL AND in_control IS NOT NULL
    GROUP BY customer_id, campaign_date
), outcomes AS (
    SELECT campaign_date,
           (SELECT movie_genre
            FROM rentals_by_genre r
            WHERE r.customer_id = e.customer_id AND coalesce(greatest(rental_date, last_update) < campaign_date, true)
            GROUP BY movie_genre
            ORDER BY count(*) DESC, movie_genre DESC NULLS LAST
            LIMIT 1) AS first_genre,
           (SELECT count(DISTINCT rental_id)
            FROM rental r
            WHERE r.customer_id = e.customer_id
              AND rental_date >= campaign_date AND rental_date < campaign_date + 30) AS rentals,
           in_control
    FROM entries e
), arms AS (
    SELECT *, if(in_control, NULL, rentals) AS mailed, if(in_control, rentals, NULL) AS held_back FROM outcomes
)
SELECT campaign_date,
       first_genre,
       count(mailed) AS mailed_customers,
       count(held_back) AS control_customers,
       avg(mailed) AS mailed_rentals,
       avg(held_back) AS control_rentals,
       avg(mailed) - avg(held_back) AS uplift,
       sqrt(var_samp(mailed) / count(mailed) + var_samp(held_back) / count(held_back)) AS standard_error
FROM arms
GROUP BY campaign_date, first_genre
