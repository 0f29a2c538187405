SELECT snapshot_id, customer_id, CAST(count(*) AS BIGINT) AS n_movements,
       CAST(sum(amount) FILTER (direction = 'ENTRADA') AS DECIMAL(28, 2)) AS total_in,
       CAST(sum(amount) FILTER (direction = 'SALIDA') AS DECIMAL(28, 2)) AS total_out,
       CAST(count(*) FILTER (amount IS NULL) AS BIGINT) AS n_null_amount
FROM staged GROUP BY snapshot_id, customer_id
