-- Snapshot files of the landing listing with their ids and load order.
snap_files AS (
    SELECT file_name, checksum,
           COALESCE(TRY_CAST(NULLIF(regexp_extract(file_name, '^movimientos_dia_T([0-9]*)\.parquet$', 1), '') AS INTEGER), 0) AS snapshot_id
    FROM landing_files
    WHERE regexp_full_match(file_name, 'movimientos_dia_T[0-9]*\.parquet')
),
manifest AS (
    SELECT snapshot_id, file_name, checksum,
           CAST(row_number() OVER (ORDER BY snapshot_id, file_name) AS INTEGER) AS load_order
    FROM snap_files
)
