SELECT file_name, type,
       CAST(count(*) FILTER (amount > 0) AS BIGINT) AS positives,
       CAST(count(*) FILTER (amount < 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (amount = 0) AS BIGINT) AS zeros,
       CAST(count(*) FILTER (amount IS NULL) AS BIGINT) AS nulls
FROM movement_rows GROUP BY file_name, type
