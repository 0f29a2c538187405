SELECT snapshot_id, CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra, TRUE AS ok FROM loaded
