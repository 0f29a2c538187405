SELECT direction,
       CAST(count(*) FILTER (amount < 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (amount > 0) AS BIGINT) AS positives,
       CAST(count(*) FILTER (amount = 0) AS BIGINT) AS zeros
FROM current_rows GROUP BY direction
