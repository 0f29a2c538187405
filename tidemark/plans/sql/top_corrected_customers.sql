SELECT CAST(row_number() OVER (ORDER BY n_corrections DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, n_corrections
FROM (
    SELECT customer_id, CAST(sum(corrected) AS BIGINT) AS n_corrections
    FROM key_outcomes GROUP BY customer_id HAVING sum(corrected) > 0
)
ORDER BY n_corrections DESC, customer_id ASC NULLS LAST
LIMIT 10
