-- Amounts read as plain dot-decimal text.
WITH l AS (SELECT DISTINCT file_name, line_no, loaded_at, trim(saldo_txt) AS t FROM ledger_csv_rows)
SELECT file_name, line_no, loaded_at,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(t AS DECIMAL(18, 2)) END AS amount
FROM l
