SELECT customer_id,
       CAST(sum(new_ambiguous) AS BIGINT) AS new_ambiguous,
       CAST(sum(deleted_ambiguous) AS BIGINT) AS deleted_ambiguous,
       CAST(count(DISTINCT new_id) FILTER (new_ambiguous + deleted_ambiguous > 0) AS BIGINT) AS n_snapshots
FROM key_outcomes
GROUP BY customer_id
HAVING sum(new_ambiguous) + sum(deleted_ambiguous) > 0
