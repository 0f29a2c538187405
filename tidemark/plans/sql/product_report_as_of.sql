SELECT k.as_of, s.product, CAST(count(*) AS BIGINT) AS n_movements,
       CAST(round(sum(s.amount) FILTER (s.direction = 'ENTRADA')) AS BIGINT) AS total_in,
       CAST(round(sum(s.amount) FILTER (s.direction = 'SALIDA')) AS BIGINT) AS total_out,
       CAST(count(*) FILTER (s.amount IS NULL) AS BIGINT) AS n_null_amount
FROM (
    SELECT snapshot_id AS as_of FROM loaded
    ORDER BY snapshot_id
    LIMIT 1 OFFSET (SELECT count(*) // 2 FROM loaded)
) k JOIN staged s ON s.snapshot_id = k.as_of
GROUP BY k.as_of, s.product
