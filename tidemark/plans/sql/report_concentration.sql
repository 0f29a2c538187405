SELECT COALESCE(institution, 'Sin entidad') AS institution, n,
       CAST(CAST((2000 * n + total) // (2 * total) AS DECIMAL(20, 0)) / 10 AS DECIMAL(4, 1)) AS pct
FROM (
    SELECT institution, CAST(count(*) AS BIGINT) AS n, sum(count(*)) OVER () AS total
    FROM current_rows GROUP BY institution
)
