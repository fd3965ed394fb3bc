WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', rental_date)::DATE AS month
    FROM rental
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id
), calendar AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM active)))) AS months
    FROM cohorts
)
SELECT cohort_month, months::INT AS months_since, count(month) AS customers, count(month) / count(*) AS share
FROM calendar c
LEFT JOIN active a ON a.customer_id = c.customer_id AND date_diff('month', cohort_month, month) = months
GROUP BY cohort_month, months
