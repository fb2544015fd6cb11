-- Entry dates from text: yyyy-mm-dd or month-first m/d/yyyy, optional time dropped.
WITH l AS (SELECT DISTINCT file_name, line_no, loaded_at, trim(data_txt) AS t FROM ledger_csv_rows)
SELECT file_name, line_no, loaded_at,
       CASE
         WHEN regexp_full_match(t, '([0-9]{4}-[0-9]{2}-[0-9]{2})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
           THEN CAST(try_strptime(regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(t, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
           THEN CAST(try_strptime(regexp_extract(t, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%m/%d/%Y') AS DATE)
       END AS entry_date
FROM l
