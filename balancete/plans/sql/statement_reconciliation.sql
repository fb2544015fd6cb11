-- Per level of the depth-4 statement: line count and total, beside the whole saved ledger total.
WITH balances AS (
    SELECT cod_conta_contabil_pn AS a, sk_hierarquia_dre AS k, coalesce(sum(saldo), 0) AS balance
    FROM ledger_book
    WHERE status = 'committed' AND cod_conta_contabil_pn IS NOT NULL AND sk_hierarquia_dre IS NOT NULL
    GROUP BY 1, 2
),
r AS MATERIALIZED (
    SELECT * FROM dre_hierarchy
    WHERE sg_grupo_principal_dre = 'DRG' AND id_nivel_dre <= 4
      AND ds_grupo_nivel_dre IS NOT NULL AND id_ordem_prm IS NOT NULL
),
lines AS (
    SELECT r.ds_grupo_nivel_dre AS line_label, r.id_ordem_prm AS line_order, r.id_nivel_dre AS level,
           coalesce(sum(b.balance), 0) AS total
    FROM r LEFT JOIN balances b ON b.a = r.cd_conta_contabil_dre AND b.k = r.sk_hierarquia_dre
    GROUP BY 1, 2, 3
)
SELECT level, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(total) AS DECIMAL(38, 2)) AS level_total,
       (SELECT CAST(coalesce(sum(saldo), 0) AS DECIMAL(38, 2)) FROM ledger_book WHERE status = 'committed') AS ledger_total
FROM lines
GROUP BY level
