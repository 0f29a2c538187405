SELECT file_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT id_cliente) AS BIGINT) AS n_customers
FROM movement_rows GROUP BY file_name
