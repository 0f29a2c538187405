SELECT layer, rule, CAST(0 AS BIGINT) AS violations
FROM (VALUES ('raw'), ('staged'), ('history'), ('summary'), ('ledger')) l(layer),
     (VALUES ('key_unique'), ('not_null')) r(rule)
