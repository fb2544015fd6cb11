-- Per delivery: lines, distinct lines, bad dates, missing and bad amounts, amount format.
WITH d AS (SELECT DISTINCT file_name, line_no, loaded_at, trim(data_txt) AS dt, trim(saldo_txt) AS st
           FROM ledger_csv_rows),
f AS (
    SELECT *,
           NOT (st IS NULL OR st = '' OR st IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A')) AS present,
           regexp_full_match(st, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS plain,
           regexp_full_match(replace(replace(st, '.', ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND try_cast(replace(replace(st, '.', ''), ',', '.') AS DECIMAL(18, 2)) IS NOT NULL AS br_ok,
           regexp_full_match(st, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND try_cast(st AS DECIMAL(18, 2)) IS NOT NULL AS plain_ok,
           CASE
             WHEN regexp_full_match(dt, '([0-9]{4}-[0-9]{2}-[0-9]{2})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
               THEN try_strptime(regexp_extract(dt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') IS NOT NULL
             WHEN regexp_full_match(dt, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
               THEN try_strptime(regexp_extract(dt, '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%m/%d/%Y') IS NOT NULL
             ELSE false
           END AS date_ok
    FROM d
),
per AS (
    SELECT file_name, loaded_at,
           CAST(count(*) AS BIGINT) AS distinct_lines,
           CAST(count(*) FILTER (WHERE dt IS NOT NULL AND dt <> '' AND NOT date_ok) AS BIGINT) AS bad_dates,
           CAST(count(*) FILTER (WHERE NOT present) AS BIGINT) AS missing_amounts,
           bool_or(present AND NOT coalesce(plain, false)) AS is_br,
           count(*) FILTER (WHERE present AND NOT coalesce(br_ok, false)) AS bad_br,
           count(*) FILTER (WHERE present AND NOT coalesce(plain_ok, false)) AS bad_plain
    FROM f GROUP BY 1, 2
),
raw AS (SELECT file_name, loaded_at, CAST(count(*) AS BIGINT) AS lines FROM ledger_csv_rows GROUP BY 1, 2)
SELECT p.file_name, p.loaded_at, r.lines, p.distinct_lines, p.bad_dates, p.missing_amounts,
       CAST(CASE WHEN p.is_br THEN p.bad_br ELSE p.bad_plain END AS BIGINT) AS bad_amounts,
       CASE WHEN p.is_br THEN 'br' ELSE 'plain' END AS amount_format
FROM per p JOIN raw r ON r.file_name = p.file_name AND r.loaded_at = p.loaded_at
