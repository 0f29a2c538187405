SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_movements,
       CAST(round(sum(amount) FILTER (direction = 'ENTRADA')) AS BIGINT) AS total_in,
       CAST(round(sum(amount) FILTER (direction = 'SALIDA')) AS BIGINT) AS total_out
FROM current_rows GROUP BY 1
