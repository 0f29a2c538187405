SELECT txn_date, CAST(count(*) AS BIGINT) AS n
FROM current_rows GROUP BY txn_date
ORDER BY txn_date DESC NULLS LAST
LIMIT 10
