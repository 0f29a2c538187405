SELECT file_name,
       CAST(count(*) FILTER (isfinite(amount)) AS BIGINT) AS n_checked,
       CAST(count(*) FILTER (isfinite(amount) AND decimals > 2) AS BIGINT) AS n_over_precision
FROM (
    SELECT file_name, amount,
           CASE
               WHEN CAST(amount AS VARCHAR) LIKE '%e%' THEN
                   length(COALESCE(NULLIF(regexp_extract(split_part(CAST(amount AS VARCHAR), 'e', 1), '\.([0-9]*)$', 1), '0'), ''))
                   - CAST(split_part(CAST(amount AS VARCHAR), 'e', 2) AS INTEGER)
               ELSE length(COALESCE(NULLIF(regexp_extract(CAST(amount AS VARCHAR), '\.([0-9]*)$', 1), '0'), ''))
           END AS decimals
    FROM movement_rows
)
GROUP BY file_name
