SELECT snapshot_id, row_pos, invalid_date, unknown_direction, unknown_fund, null_amount, negative_amount,
       zero_amount, null_description, null_institution
FROM staged
