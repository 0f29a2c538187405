-- Order-independent change counts between consecutive loaded snapshots:
-- per content value min(a, b) rows are unchanged; leftovers per key decide the rest.
pairs AS (
    SELECT snapshot_id AS new_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS old_id FROM loaded
),
sides AS (
    SELECT p.new_id, s.candidate, s.movement, s.customer_id, s.product, s.txn_date, 1 AS is_in
    FROM pairs p JOIN staged s ON s.snapshot_id = p.new_id
    UNION ALL
    SELECT p.new_id, s.candidate, s.movement, s.customer_id, s.product, s.txn_date, 0 AS is_in
    FROM pairs p JOIN staged s ON s.snapshot_id = p.old_id
),
per_content AS (
    SELECT new_id, candidate, movement, customer_id, product, txn_date,
           sum(is_in) AS n_in, sum(1 - is_in) AS n_cur
    FROM sides GROUP BY ALL
),
per_key AS (
    SELECT new_id, candidate, customer_id, product, txn_date,
           sum(least(n_in, n_cur)) AS same,
           sum(greatest(n_in - n_cur, 0)) AS left_in,
           sum(greatest(n_cur - n_in, 0)) AS left_cur
    FROM per_content GROUP BY ALL
),
key_outcomes AS (
    SELECT new_id, candidate, customer_id, product, txn_date,
           same AS unchanged,
           CASE WHEN left_in = 1 AND left_cur = 1 THEN 1 ELSE 0 END AS corrected,
           CASE WHEN left_cur = 0 THEN left_in ELSE 0 END AS new,
           CASE WHEN left_in = 0 THEN left_cur ELSE 0 END AS deleted,
           CASE WHEN left_cur > 0 AND NOT (left_in = 1 AND left_cur = 1) THEN left_in ELSE 0 END AS new_ambiguous,
           CASE WHEN left_in > 0 AND NOT (left_in = 1 AND left_cur = 1) THEN left_cur ELSE 0 END AS deleted_ambiguous
    FROM per_key
),
outcomes AS (
    SELECT p.new_id AS snapshot_id,
           CAST(COALESCE(sum(k.unchanged), 0) AS BIGINT) AS unchanged,
           CAST(COALESCE(sum(k.corrected), 0) AS BIGINT) AS corrected,
           CAST(COALESCE(sum(k.new), 0) AS BIGINT) AS new,
           CAST(COALESCE(sum(k.deleted), 0) AS BIGINT) AS deleted,
           CAST(COALESCE(sum(k.new_ambiguous), 0) AS BIGINT) AS new_ambiguous,
           CAST(COALESCE(sum(k.deleted_ambiguous), 0) AS BIGINT) AS deleted_ambiguous
    FROM pairs p LEFT JOIN key_outcomes k ON k.new_id = p.new_id
    GROUP BY p.new_id
),
summary AS (
    SELECT o.snapshot_id,
           CAST((SELECT count(*) FROM staged s WHERE s.snapshot_id = o.snapshot_id) AS BIGINT) AS n_rows,
           o.unchanged, o.corrected, o.new, o.deleted, o.new_ambiguous, o.deleted_ambiguous
    FROM outcomes o
)
