-- uses: genre_count
SELECT *,
       (sum(total_rent) OVER (PARTITION BY customer_id))::BIGINT AS customer_total,
       ((20000 * total_rent + customer_total) // (2 * customer_total)) / 100 AS percentage
FROM genre_count
WHERE customer_id IS NOT NULL
