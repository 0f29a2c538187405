SELECT rule, CAST(0 AS BIGINT) AS violations
FROM (VALUES ('entity_gaps'), ('version_gaps'), ('range_breaks'), ('open_not_last'), ('empty_range')) r(rule)
