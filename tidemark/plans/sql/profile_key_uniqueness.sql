SELECT file_name, 'id_cliente' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT id_cliente) AS BIGINT) AS n_distinct, count(*) = count(DISTINCT id_cliente) AS is_unique
FROM movement_rows GROUP BY file_name
