-- uses: final_output
SELECT * FROM final_output ORDER BY customer_id LIMIT 5
