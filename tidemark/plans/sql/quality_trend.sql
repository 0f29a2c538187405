SELECT snapshot_id, flag, n, rate, lag(rate) OVER (PARTITION BY flag ORDER BY snapshot_id) AS prev_rate,
       rate - lag(rate) OVER (PARTITION BY flag ORDER BY snapshot_id) AS delta
FROM (
    SELECT snapshot_id, flag, CAST(n AS BIGINT) AS n, CASE WHEN rows > 0 THEN n / rows END AS rate
    FROM (
        SELECT snapshot_id, count(*) AS rows,
               count(*) FILTER (invalid_date) AS invalid_date, count(*) FILTER (unknown_direction) AS unknown_direction,
               count(*) FILTER (unknown_fund) AS unknown_fund, count(*) FILTER (null_amount) AS null_amount,
               count(*) FILTER (negative_amount) AS negative_amount, count(*) FILTER (zero_amount) AS zero_amount,
               count(*) FILTER (null_description) AS null_description, count(*) FILTER (null_institution) AS null_institution
        FROM staged GROUP BY snapshot_id
    ) UNPIVOT (n FOR flag IN (invalid_date, unknown_direction, unknown_fund, null_amount, negative_amount,
                              zero_amount, null_description, null_institution))
)
