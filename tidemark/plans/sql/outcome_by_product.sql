SELECT new_id AS snapshot_id, product,
       CAST(sum(unchanged) AS BIGINT) AS unchanged, CAST(sum(corrected) AS BIGINT) AS corrected,
       CAST(sum(new) AS BIGINT) AS new, CAST(sum(deleted) AS BIGINT) AS deleted,
       CAST(sum(new_ambiguous) AS BIGINT) AS new_ambiguous, CAST(sum(deleted_ambiguous) AS BIGINT) AS deleted_ambiguous
FROM key_outcomes
GROUP BY new_id, product
HAVING sum(unchanged) + sum(corrected) + sum(new) + sum(deleted) + sum(new_ambiguous) + sum(deleted_ambiguous) > 0
