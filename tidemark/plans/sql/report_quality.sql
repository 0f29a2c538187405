SELECT snapshot_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (null_amount) AS BIGINT) AS null_amount,
       CAST(count(*) FILTER (negative_amount) AS BIGINT) AS negative_amount,
       CAST(count(*) FILTER (zero_amount) AS BIGINT) AS zero_amount,
       CAST(count(*) FILTER (null_description) AS BIGINT) AS null_description,
       CAST(count(*) FILTER (null_institution) AS BIGINT) AS null_institution,
       CAST(count(*) FILTER (invalid_date) AS BIGINT) AS invalid_date,
       CAST(count(*) FILTER (unknown_direction) AS BIGINT) AS unknown_direction,
       CAST(count(*) FILTER (unknown_fund) AS BIGINT) AS unknown_fund
FROM staged GROUP BY snapshot_id
