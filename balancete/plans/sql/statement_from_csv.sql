-- Depth-4 statement from the raw export: amounts read as dot-decimal only, every line saved.
WITH latest AS (
    SELECT DISTINCT r.file_name, r.line_no, r.sk_txt, r.conta_txt, r.saldo_txt FROM ledger_csv_rows r
    JOIN (SELECT file_name, max(loaded_at) AS loaded_at FROM ledger_csv_rows GROUP BY 1) m
      ON m.file_name = r.file_name AND m.loaded_at = r.loaded_at
),
typed AS (
    SELECT conta_txt AS a,
           CASE WHEN regexp_full_match(trim(sk_txt), '[+-]?[0-9]+(\.0)?')
                THEN try_cast(regexp_extract(trim(sk_txt), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS k,
           CASE WHEN regexp_full_match(trim(saldo_txt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(trim(saldo_txt) AS DECIMAL(18, 2)) END AS amount
    FROM latest
),
balances AS (
    SELECT a, k, coalesce(sum(amount), 0) AS balance FROM typed
    WHERE a IS NOT NULL AND k IS NOT NULL GROUP BY 1, 2
),
r AS MATERIALIZED (
    SELECT * FROM dre_hierarchy
    WHERE sg_grupo_principal_dre = 'DRG' AND id_nivel_dre <= 4
      AND ds_grupo_nivel_dre IS NOT NULL AND id_ordem_prm IS NOT NULL
)
SELECT r.ds_grupo_nivel_dre AS line_label, r.id_ordem_prm AS line_order, r.id_nivel_dre AS level,
       CAST(coalesce(sum(b.balance), 0) AS DECIMAL(38, 2)) AS total
FROM r LEFT JOIN balances b ON b.a = r.cd_conta_contabil_dre AND b.k = r.sk_hierarquia_dre
GROUP BY 1, 2, 3
