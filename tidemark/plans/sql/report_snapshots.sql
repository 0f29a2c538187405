SELECT l.snapshot_id, l.file_name, CAST(count(r.row_pos) AS BIGINT) AS n_rows
FROM loaded l LEFT JOIN raw r ON r.snapshot_id = l.snapshot_id
GROUP BY l.snapshot_id, l.file_name
