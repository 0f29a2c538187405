SELECT file_name, min(amount) AS min_amount, max(amount) AS max_amount, round(avg(amount), 2) AS mean_amount,
       CAST(count(*) FILTER (amount < 0) AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (amount = 0) AS BIGINT) AS n_zero
FROM movement_rows GROUP BY file_name
