SELECT (SELECT min(snapshot_id) FROM loaded) AS old_snapshot, (SELECT max(snapshot_id) FROM loaded) AS new_snapshot,
       o.outcome, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM (VALUES ('UNCHANGED'), ('CORRECTED'), ('NEW'), ('DELETED'), ('NEW_AMBIGUOUS'), ('DELETED_AMBIGUOUS')) o(outcome)
LEFT JOIN (
    SELECT 'UNCHANGED' AS outcome, sum(same) AS n FROM ends_key
    UNION ALL SELECT 'CORRECTED', count(*) FILTER (left_in = 1 AND left_cur = 1) FROM ends_key
    UNION ALL SELECT 'NEW', sum(left_in) FILTER (left_cur = 0) FROM ends_key
    UNION ALL SELECT 'DELETED', sum(left_cur) FILTER (left_in = 0) FROM ends_key
    UNION ALL SELECT 'NEW_AMBIGUOUS', sum(left_in) FILTER (left_cur > 0 AND NOT (left_in = 1 AND left_cur = 1)) FROM ends_key
    UNION ALL SELECT 'DELETED_AMBIGUOUS', sum(left_cur) FILTER (left_in > 0 AND NOT (left_in = 1 AND left_cur = 1)) FROM ends_key
) c ON c.outcome = o.outcome
