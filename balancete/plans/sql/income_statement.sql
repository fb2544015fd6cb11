-- Depth-4 income statement of saved entries, in display order.
WITH balances AS (
    SELECT cod_conta_contabil_pn AS account_code,
           sk_hierarquia_dre AS hierarchy_key,
           coalesce(sum(saldo), 0) AS balance
    FROM ledger_book
    WHERE status = 'committed'
      AND cod_conta_contabil_pn IS NOT NULL
      AND sk_hierarquia_dre IS NOT NULL
    GROUP BY 1, 2
),
statement_rows AS MATERIALIZED (
    SELECT *
    FROM dre_hierarchy
    WHERE sg_grupo_principal_dre = 'DRG'
      AND id_nivel_dre <= 4
      AND ds_grupo_nivel_dre IS NOT NULL
      AND id_ordem_prm IS NOT NULL
)
SELECT r.ds_grupo_nivel_dre AS line_label,
       r.id_ordem_prm AS line_order,
       r.id_nivel_dre AS level,
       CAST(coalesce(sum(b.balance), 0) AS DECIMAL(38, 2)) AS total
FROM statement_rows r
LEFT JOIN balances b
  ON b.account_code = r.cd_conta_contabil_dre
 AND b.hierarchy_key = r.sk_hierarquia_dre
GROUP BY 1, 2, 3
ORDER BY line_order, line_label, level
