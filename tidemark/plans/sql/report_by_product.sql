SELECT product, CAST(count(*) AS BIGINT) AS n_movements,
       CAST(round(sum(amount) FILTER (direction = 'ENTRADA')) AS BIGINT) AS total_in,
       CAST(round(sum(amount) FILTER (direction = 'SALIDA')) AS BIGINT) AS total_out,
       CAST(count(*) FILTER (amount IS NULL) AS BIGINT) AS n_null_amount
FROM current_rows GROUP BY product
