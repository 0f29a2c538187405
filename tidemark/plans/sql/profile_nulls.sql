SELECT file_name,
       CAST(count(*) FILTER (id_cliente IS NULL) AS BIGINT) AS id_cliente,
       CAST(count(*) FILTER (date IS NULL) AS BIGINT) AS date,
       CAST(count(*) FILTER (product IS NULL) AS BIGINT) AS product,
       CAST(count(*) FILTER (type IS NULL) AS BIGINT) AS type,
       CAST(count(*) FILTER (fund IS NULL) AS BIGINT) AS fund,
       CAST(count(*) FILTER (amount IS NULL) AS BIGINT) AS amount,
       CAST(count(*) FILTER (description IS NULL) AS BIGINT) AS description,
       CAST(count(*) FILTER (commercial_name IS NULL) AS BIGINT) AS commercial_name
FROM movement_rows GROUP BY file_name
