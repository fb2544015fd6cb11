-- Dot-decimal amounts in the latest deliveries that another amount makes Brazilian.
WITH latest AS (
    SELECT DISTINCT r.file_name, r.line_no, r.loaded_at, r.saldo_txt FROM ledger_csv_rows r
    JOIN (SELECT file_name, max(loaded_at) AS loaded_at FROM ledger_csv_rows GROUP BY 1) m
      ON m.file_name = r.file_name AND m.loaded_at = r.loaded_at
),
brazilian AS (
    SELECT file_name FROM latest
    WHERE trim(saldo_txt) NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A')
      AND NOT regexp_full_match(trim(saldo_txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT file_name, line_no, saldo_txt, try_cast(replace(trim(saldo_txt), '.', '') AS DECIMAL(18, 2)) AS loaded_amount,
       try_cast(trim(saldo_txt) AS DECIMAL(18, 2)) AS true_amount
FROM latest WHERE regexp_full_match(trim(saldo_txt), '[+-]?[0-9]+\.[0-9]{1,2}') AND file_name IN (SELECT file_name FROM brazilian)
