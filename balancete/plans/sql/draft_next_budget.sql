-- Monthly totals of 2025 moved to 2026, for cost centre, account and key that the hierarchy has together.
WITH hierarchy AS MATERIALIZED (SELECT * FROM dre_hierarchy),
labels AS (
    SELECT cd_conta_contabil_dre AS a, sk_hierarquia_dre AS k, arg_min_null(ds_grupo_nivel_dre, source_pos) AS label FROM hierarchy GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', l.data) + INTERVAL 1 YEAR AS DATE) AS entry_date, l.sk_hierarquia_dre AS hierarchy_key,
       l.cod_conta_contabil_pn AS account_code, any_value(d.label) AS account_desc, l.cod_centro_custo AS cost_center,
       CAST(coalesce(sum(l.saldo), 0) AS DECIMAL(28, 2)) AS amount
FROM ledger_book l JOIN labels d ON d.a = l.cod_conta_contabil_pn AND d.k = l.sk_hierarquia_dre
WHERE l.status = 'committed' AND year(l.data) = 2025
  AND EXISTS (SELECT 1 FROM hierarchy h WHERE h.cd_centro_custo_dre = l.cod_centro_custo
              AND h.cd_conta_contabil_dre = l.cod_conta_contabil_pn AND h.sk_hierarquia_dre = l.sk_hierarquia_dre)
GROUP BY 1, 2, 3, 5
