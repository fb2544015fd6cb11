-- Depth-4 statement per calendar month with saved entries; every line in every month.
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', data) AS DATE) AS month
    FROM ledger_book WHERE status = 'committed' AND data IS NOT NULL
),
balances AS (
    SELECT CAST(date_trunc('month', data) AS DATE) AS month, cod_conta_contabil_pn AS a, sk_hierarquia_dre AS k,
           sum(saldo) AS balance
    FROM ledger_book
    WHERE status = 'committed' AND data IS NOT NULL
      AND cod_conta_contabil_pn IS NOT NULL AND sk_hierarquia_dre IS NOT NULL
    GROUP BY 1, 2, 3
),
r AS MATERIALIZED (
    SELECT * FROM dre_hierarchy
    WHERE sg_grupo_principal_dre = 'DRG' AND id_nivel_dre <= 4
      AND ds_grupo_nivel_dre IS NOT NULL AND id_ordem_prm IS NOT NULL
)
SELECT m.month, r.ds_grupo_nivel_dre AS line_label, r.id_ordem_prm AS line_order, r.id_nivel_dre AS level,
       CAST(coalesce(sum(b.balance), 0) AS DECIMAL(38, 2)) AS total
FROM months m
CROSS JOIN r
LEFT JOIN balances b ON b.month = m.month AND b.a = r.cd_conta_contabil_dre AND b.k = r.sk_hierarquia_dre
GROUP BY 1, 2, 3, 4
