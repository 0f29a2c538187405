SELECT snapshot_id, file_name, load_order,
       CASE
           WHEN row_number() OVER (PARTITION BY snapshot_id ORDER BY load_order) = 1 THEN 'LOAD'
           WHEN checksum = first_value(checksum) OVER (PARTITION BY snapshot_id ORDER BY load_order) THEN 'SKIP'
           ELSE 'CONFLICT'
       END AS decision
FROM manifest
