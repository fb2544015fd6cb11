-- Per delivery: slash dates that read only day first or only month first, and the order to use.
WITH l AS (
    SELECT file_name, loaded_at,
           regexp_full_match(trim(data_txt), '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AS slash,
           regexp_extract(trim(data_txt), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1) AS part
    FROM ledger_csv_rows
),
r AS (
    SELECT file_name, loaded_at, slash,
           try_strptime(part, '%d/%m/%Y') IS NOT NULL AS d_ok,
           try_strptime(part, '%m/%d/%Y') IS NOT NULL AS m_ok
    FROM l
),
c AS (
    SELECT file_name, loaded_at,
           CAST(count(*) FILTER (WHERE slash AND d_ok AND NOT m_ok) AS BIGINT) AS dayfirst_only,
           CAST(count(*) FILTER (WHERE slash AND m_ok AND NOT d_ok) AS BIGINT) AS monthfirst_only
    FROM r GROUP BY 1, 2
)
SELECT file_name, loaded_at, dayfirst_only, monthfirst_only,
       CASE WHEN dayfirst_only > 0 AND monthfirst_only = 0 THEN 'dayfirst' ELSE 'monthfirst' END AS date_order
FROM c
