SELECT m.file_name, m.row_pos, m.id_cliente, m.date, m.product, m.type, m.fund, m.amount, m.description, m.commercial_name
FROM movement_rows m
JOIN (SELECT file_name, arg_min(id_cliente, row_pos) AS first_customer FROM movement_rows GROUP BY file_name) f
  ON f.file_name = m.file_name AND m.id_cliente = f.first_customer
