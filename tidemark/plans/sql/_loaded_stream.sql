-- The file loaded for each snapshot id by the continuous ingest: the first to land
-- (ties in load order).
loaded AS (
    SELECT m.snapshot_id, m.file_name, m.checksum
    FROM manifest m JOIN landing_files f ON f.file_name = m.file_name
    QUALIFY row_number() OVER (PARTITION BY m.snapshot_id ORDER BY f.landed_at, m.load_order) = 1
)
