SELECT p.new_id AS snapshot_id,
       CAST(COALESCE(sum(k.new + k.new_ambiguous), 0) AS BIGINT) AS n_new,
       (SELECT max(s.txn_date) FROM staged s WHERE s.snapshot_id = p.old_id) AS prev_max_date,
       CAST(COALESCE(sum(k.new + k.new_ambiguous) FILTER (k.txn_date <= (SELECT max(s.txn_date) FROM staged s WHERE s.snapshot_id = p.old_id)), 0) AS BIGINT) AS n_late,
       CAST(COALESCE(sum(k.new + k.new_ambiguous) FILTER (k.txn_date IS NULL), 0) AS BIGINT) AS n_no_date
FROM pairs p LEFT JOIN key_outcomes k ON k.new_id = p.new_id
WHERE p.old_id IS NOT NULL
GROUP BY p.new_id, p.old_id
