SELECT snapshot_id, row_pos, customer_id, txn_date, product, direction, fund, amount, description, institution,
       invalid_date, unknown_direction, unknown_fund, null_amount, negative_amount, zero_amount,
       null_description, null_institution
FROM staged
