SELECT file_name,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'yyyy-mm-dd'
            WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'dd/mm/yyyy'
            ELSE 'otro' END AS format,
       CAST(count(*) AS BIGINT) AS n, min(date) AS example
FROM movement_rows GROUP BY ALL
