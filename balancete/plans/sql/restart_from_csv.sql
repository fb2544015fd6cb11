-- The ledger and all valid requests once each: those from before the restart saved, later ones staged.
WITH hierarchy AS MATERIALIZED (SELECT * FROM dre_hierarchy),
labels AS (
    SELECT cd_conta_contabil_dre AS account, sk_hierarquia_dre AS key, arg_min_null(ds_grupo_nivel_dre, source_pos) AS label
    FROM hierarchy GROUP BY 1, 2
),
requests AS (
    SELECT r.data, r.sk_hierarquia_dre, r.cod_conta_contabil_pn, l.label, r.cod_centro_custo,
           CAST(round(CAST(CAST(r.saldo AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS saldo,
           r.received_at < TIMESTAMP '2025-01-01' AS early
    FROM entry_requests r LEFT JOIN labels l ON l.account = r.cod_conta_contabil_pn AND l.key = r.sk_hierarquia_dre
    WHERE r.cod_centro_custo <> 'Selecione' AND r.cod_conta_contabil_pn <> 'Selecione'
      AND EXISTS (SELECT 1 FROM hierarchy h WHERE h.cd_centro_custo_dre = r.cod_centro_custo
                  AND h.cd_conta_contabil_dre = r.cod_conta_contabil_pn AND h.sk_hierarquia_dre = r.sk_hierarquia_dre)
)
SELECT 'committed' AS status, data AS entry_date, sk_hierarquia_dre AS hierarchy_key, nullif(cod_conta_contabil_pn, '') AS account_code,
       nullif(desc_conta_contabil_pn, '') AS account_desc, nullif(cod_centro_custo, '') AS cost_center, saldo AS amount
FROM ledger_book
UNION ALL
SELECT CASE WHEN early THEN 'committed' ELSE 'pending' END, data, sk_hierarquia_dre,
       CASE WHEN early THEN nullif(cod_conta_contabil_pn, '') ELSE cod_conta_contabil_pn END,
       CASE WHEN early THEN nullif(label, '') ELSE label END,
       CASE WHEN early THEN nullif(cod_centro_custo, '') ELSE cod_centro_custo END, saldo
FROM requests
