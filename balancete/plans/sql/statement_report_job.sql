-- Depth-1 statement as the page shows it, totals in Brazilian currency text.
WITH balances AS (
    SELECT cod_conta_contabil_pn AS a, sk_hierarquia_dre AS k, coalesce(sum(saldo), 0) AS balance
    FROM ledger_book
    WHERE status = 'committed' AND cod_conta_contabil_pn IS NOT NULL AND sk_hierarquia_dre IS NOT NULL
    GROUP BY 1, 2
),
r AS MATERIALIZED (
    SELECT * FROM dre_hierarchy
    WHERE sg_grupo_principal_dre = 'DRG' AND id_nivel_dre <= 1
      AND ds_grupo_nivel_dre IS NOT NULL AND id_ordem_prm IS NOT NULL
),
lines AS (
    SELECT r.ds_grupo_nivel_dre AS line_label, r.id_ordem_prm AS line_order, r.id_nivel_dre AS level,
           CAST(coalesce(sum(b.balance), 0) AS DECIMAL(38, 2)) AS total
    FROM r LEFT JOIN balances b ON b.a = r.cd_conta_contabil_dre AND b.k = r.sk_hierarquia_dre
    GROUP BY 1, 2, 3
)
SELECT line_order, level, line_label AS grupo_dre,
       'R$ ' || CASE WHEN total < 0 THEN '-' ELSE '' END
             || replace(format('{:,}', CAST(trunc(abs(total)) AS HUGEINT)), ',', '.')
             || ',' || lpad(CAST(CAST(abs(total) * 100 AS HUGEINT) % 100 AS VARCHAR), 2, '0') AS valor_total
FROM lines
ORDER BY line_order, line_label, level
