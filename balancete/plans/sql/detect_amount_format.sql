-- Per delivery: 'br' when some present amount is not a plain dot-decimal number.
SELECT file_name, loaded_at,
       CASE WHEN bool_or(
              NOT (trim(saldo_txt) IS NULL OR trim(saldo_txt) = ''
                   OR trim(saldo_txt) IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A'))
              AND NOT regexp_full_match(trim(saldo_txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'br' ELSE 'plain' END AS amount_format
FROM ledger_csv_rows
GROUP BY 1, 2
