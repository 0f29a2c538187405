SELECT file_name, CAST(sum(n - 1) AS BIGINT) AS duplicates
FROM (
    SELECT file_name, count(*) AS n FROM movement_rows
    GROUP BY file_name, id_cliente, date, product, type, fund, amount, description, commercial_name
)
GROUP BY file_name
