SELECT file_name, CAST(min(n) AS BIGINT) AS min_rows,
       CAST(CAST((20 * sum(n) + count(*)) // (2 * count(*)) AS DECIMAL(20, 0)) / 10 AS DECIMAL(20, 1)) AS mean_rows,
       CAST(max(n) AS BIGINT) AS max_rows
FROM (SELECT file_name, id_cliente, count(*) AS n FROM movement_rows GROUP BY file_name, id_cliente)
GROUP BY file_name
