SELECT snapshot_id, row_pos, id_cliente, date, product, type, fund, amount, description, commercial_name FROM raw
