SELECT snapshot_id, n_rows,
       CAST(COALESCE(lag(n_rows) OVER (ORDER BY snapshot_id), 0) AS BIGINT) AS prev_rows,
       n_rows = unchanged + corrected + new + new_ambiguous AS incoming_ok,
       COALESCE(lag(n_rows) OVER (ORDER BY snapshot_id), 0) = unchanged + corrected + deleted + deleted_ambiguous AS previous_ok
FROM summary
