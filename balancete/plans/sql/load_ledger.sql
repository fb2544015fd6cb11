-- Typed, saved ledger from each file's latest delivery; lines without a valid date left out.
WITH latest AS (
    SELECT DISTINCT r.* FROM ledger_csv_rows r
    JOIN (SELECT file_name, max(loaded_at) AS loaded_at FROM ledger_csv_rows GROUP BY 1) m
      ON m.file_name = r.file_name AND m.loaded_at = r.loaded_at
),
fmt AS (
    SELECT file_name, loaded_at,
           bool_or(NOT (trim(saldo_txt) IS NULL OR trim(saldo_txt) = ''
                        OR trim(saldo_txt) IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A'))
                   AND NOT regexp_full_match(trim(saldo_txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS is_br,
           -- Day first if some dates read only so, and none only month first.
           count(*) FILTER (try_strptime(regexp_extract(trim(data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$', 1), '%d/%m/%Y') IS NOT NULL AND try_strptime(regexp_extract(trim(data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$', 1), '%m/%d/%Y') IS NULL) > 0
           AND count(*) FILTER (try_strptime(regexp_extract(trim(data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$', 1), '%m/%d/%Y') IS NOT NULL AND try_strptime(regexp_extract(trim(data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$', 1), '%d/%m/%Y') IS NULL) = 0 AS dayfirst
    FROM ledger_csv_rows GROUP BY 1, 2
),
typed AS (
    SELECT l.file_name, l.line_no,
           CASE
             WHEN regexp_full_match(trim(l.data_txt), '([0-9]{4}-[0-9]{2}-[0-9]{2})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
               THEN CAST(try_strptime(regexp_extract(trim(l.data_txt), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(trim(l.data_txt), '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
               THEN CAST(CASE WHEN f.dayfirst THEN try_strptime(regexp_extract(trim(l.data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%d/%m/%Y')
                         ELSE try_strptime(regexp_extract(trim(l.data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%m/%d/%Y') END AS DATE)
           END AS entry_date,
           CASE WHEN regexp_full_match(trim(l.sk_txt), '[+-]?[0-9]+(\.0)?')
                THEN try_cast(regexp_extract(trim(l.sk_txt), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS hierarchy_key,
           l.conta_txt AS account_code, l.desc_txt AS account_desc, l.centro_txt AS cost_center,
           CASE WHEN f.is_br THEN replace(replace(trim(l.saldo_txt), '.', ''), ',', '.') ELSE trim(l.saldo_txt) END AS amount_text
    FROM latest l JOIN fmt f ON f.file_name = l.file_name AND f.loaded_at = l.loaded_at
)
SELECT file_name, line_no,
       CAST(row_number() OVER (ORDER BY file_name, line_no) - 1 AS BIGINT) AS entry_id,
       'committed' AS status, entry_date, hierarchy_key, account_code, account_desc, cost_center,
       CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(amount_text AS DECIMAL(18, 2)) END AS amount
FROM typed
WHERE entry_date IS NOT NULL
