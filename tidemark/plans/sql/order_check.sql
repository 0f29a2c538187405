SELECT snapshot_id, file_name,
       CASE WHEN snapshot_id < max(snapshot_id) OVER (ORDER BY load_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            THEN 'OUT_OF_ORDER' ELSE 'OK' END AS verdict
FROM (SELECT m.* FROM manifest m JOIN loaded l USING (file_name))
