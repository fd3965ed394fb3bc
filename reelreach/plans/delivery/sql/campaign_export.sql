-- uses: final_output
SELECT DISTINCT * FROM final_output
