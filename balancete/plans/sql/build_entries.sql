-- Accepted requests as ledger rows with the first hierarchy label as description.
WITH valid AS (
    SELECT q.* FROM entry_requests q
    WHERE q.cod_centro_custo IS NOT NULL AND q.cod_centro_custo <> 'Selecione'
      AND q.cod_conta_contabil_pn IS NOT NULL AND q.cod_conta_contabil_pn <> 'Selecione'
      AND q.sk_hierarquia_dre IS NOT NULL
      AND EXISTS (SELECT 1 FROM dre_hierarchy h
                  WHERE h.cd_centro_custo_dre = q.cod_centro_custo
                    AND h.cd_conta_contabil_dre = q.cod_conta_contabil_pn
                    AND h.sk_hierarquia_dre = q.sk_hierarquia_dre)
),
first_label AS (
    SELECT cd_conta_contabil_dre AS a, sk_hierarquia_dre AS k,
           arg_min_null(ds_grupo_nivel_dre, source_pos) AS label
    FROM dre_hierarchy GROUP BY 1, 2
)
SELECT v.request_id, v.data AS entry_date, v.sk_hierarquia_dre AS hierarchy_key,
       v.cod_conta_contabil_pn AS account_code, f.label AS account_desc,
       v.cod_centro_custo AS cost_center, CAST(v.saldo AS DECIMAL(18, 2)) AS amount
FROM valid v
LEFT JOIN first_label f ON f.a = v.cod_conta_contabil_pn AND f.k = v.sk_hierarquia_dre
