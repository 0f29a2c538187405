SELECT file_name, column_name, value, CAST(count(*) AS BIGINT) AS n
FROM (
    SELECT file_name, 'type' AS column_name, '"' || type || '"' AS value FROM movement_rows
    UNION ALL SELECT file_name, 'fund', '"' || fund || '"' FROM movement_rows
    UNION ALL SELECT file_name, 'product', '"' || product || '"' FROM movement_rows
)
GROUP BY ALL
