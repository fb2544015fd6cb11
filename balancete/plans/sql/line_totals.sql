-- Balances summed per line over every hierarchy row.
WITH balances AS (
    SELECT cod_conta_contabil_pn AS a, sk_hierarquia_dre AS k, coalesce(sum(saldo), 0) AS balance
    FROM ledger_book
    WHERE status = 'committed' AND cod_conta_contabil_pn IS NOT NULL AND sk_hierarquia_dre IS NOT NULL
    GROUP BY 1, 2
),
h AS MATERIALIZED (SELECT * FROM dre_hierarchy)
SELECT h.ds_grupo_nivel_dre AS line_label, h.id_ordem_prm AS line_order, h.id_nivel_dre AS level,
       CAST(coalesce(sum(b.balance), 0) AS DECIMAL(38, 2)) AS total
FROM h
LEFT JOIN balances b ON b.a = h.cd_conta_contabil_dre AND b.k = h.sk_hierarquia_dre
WHERE h.ds_grupo_nivel_dre IS NOT NULL AND h.id_ordem_prm IS NOT NULL AND h.id_nivel_dre IS NOT NULL
GROUP BY 1, 2, 3
