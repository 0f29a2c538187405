-- Values that cleaning can't interpret, from the raw rows whose cleaned field is NULL.
SELECT field, value, count(*) AS n_rows, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot
FROM (
    SELECT snapshot_id, 'date' AS field, trim(raw.date, ends) AS value FROM raw JOIN staged USING (snapshot_id, row_pos), blanks WHERE invalid_date
    UNION ALL
    SELECT snapshot_id, 'type', trim(raw.type, ends) FROM raw JOIN staged USING (snapshot_id, row_pos), blanks WHERE unknown_direction
    UNION ALL
    SELECT snapshot_id, 'fund', trim(raw.fund, ends) FROM raw JOIN staged USING (snapshot_id, row_pos), blanks WHERE unknown_fund
)
GROUP BY field, value
