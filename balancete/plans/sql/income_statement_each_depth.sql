-- The statement at depths 1 to 4.
WITH balances AS (
    SELECT cod_conta_contabil_pn AS a, sk_hierarquia_dre AS k, coalesce(sum(saldo), 0) AS balance
    FROM ledger_book
    WHERE status = 'committed' AND cod_conta_contabil_pn IS NOT NULL AND sk_hierarquia_dre IS NOT NULL
    GROUP BY 1, 2
),
depths AS (SELECT CAST(d AS INTEGER) AS depth FROM range(1, 5) t(d)),
r AS MATERIALIZED (
    SELECT * FROM dre_hierarchy
    WHERE sg_grupo_principal_dre = 'DRG' AND ds_grupo_nivel_dre IS NOT NULL AND id_ordem_prm IS NOT NULL
)
SELECT depths.depth, r.ds_grupo_nivel_dre AS line_label, r.id_ordem_prm AS line_order, r.id_nivel_dre AS level,
       CAST(coalesce(sum(b.balance), 0) AS DECIMAL(38, 2)) AS total
FROM depths
JOIN r ON r.id_nivel_dre <= depths.depth
LEFT JOIN balances b ON b.a = r.cd_conta_contabil_dre AND b.k = r.sk_hierarquia_dre
GROUP BY 1, 2, 3, 4
