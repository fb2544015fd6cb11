-- Lines of the latest deliveries set aside for a missing or invalid date.
WITH latest AS (
    SELECT DISTINCT r.file_name, r.line_no, r.loaded_at, r.data_txt FROM ledger_csv_rows r
    JOIN (SELECT file_name, max(loaded_at) AS loaded_at FROM ledger_csv_rows GROUP BY 1) m
      ON m.file_name = r.file_name AND m.loaded_at = r.loaded_at
),
orders AS (
    -- Day first if some dates of the delivery read only so, and none only month first.
    SELECT file_name, count(*) FILTER (try_strptime(regexp_extract(trim(data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$', 1), '%d/%m/%Y') IS NOT NULL AND try_strptime(regexp_extract(trim(data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$', 1), '%m/%d/%Y') IS NULL) > 0
           AND count(*) FILTER (try_strptime(regexp_extract(trim(data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$', 1), '%m/%d/%Y') IS NOT NULL AND try_strptime(regexp_extract(trim(data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$', 1), '%d/%m/%Y') IS NULL) = 0 AS dayfirst
    FROM latest GROUP BY 1
),
checked AS (
    SELECT *, trim(data_txt) AS t,
           CASE
             WHEN regexp_full_match(trim(data_txt), '([0-9]{4}-[0-9]{2}-[0-9]{2})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
               THEN try_strptime(regexp_extract(trim(data_txt), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')
             WHEN regexp_full_match(trim(data_txt), '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
               THEN CASE WHEN dayfirst THEN try_strptime(regexp_extract(trim(data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%d/%m/%Y')
                         ELSE try_strptime(regexp_extract(trim(data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%m/%d/%Y') END
           END AS parsed
    FROM latest JOIN orders USING (file_name)
)
SELECT file_name, line_no, loaded_at, data_txt,
       CASE WHEN t IS NULL OR t = '' THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM checked WHERE parsed IS NULL
