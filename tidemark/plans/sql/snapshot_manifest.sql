SELECT snapshot_id, file_name, checksum, load_order FROM manifest
