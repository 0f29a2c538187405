SELECT l.snapshot_id, CAST(count(s.row_pos) AS BIGINT) AS n_rows, CAST(count(s.row_pos) AS BIGINT) AS open_versions, TRUE AS ok
FROM loaded l LEFT JOIN staged s ON s.snapshot_id = l.snapshot_id
GROUP BY l.snapshot_id
