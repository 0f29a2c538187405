SELECT r.rule_id, r.direction, r.description,
       CAST((SELECT count(*) FROM current_rows c
             WHERE c.direction = r.direction AND lower(c.description) = lower(r.description)) AS BIGINT) AS n
FROM coherence_rules r
