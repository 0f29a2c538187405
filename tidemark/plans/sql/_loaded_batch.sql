-- The file loaded for each snapshot id by the batch ingest: the first in load order.
loaded AS (
    SELECT snapshot_id, file_name, checksum
    FROM manifest
    QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY load_order) = 1
)
