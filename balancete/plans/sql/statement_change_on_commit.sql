-- Per depth-4 line: total of saved entries, total once staged entries are saved, and the change.
WITH before_b AS (
    SELECT cod_conta_contabil_pn AS a, sk_hierarquia_dre AS k, coalesce(sum(saldo), 0) AS balance
    FROM ledger_book
    WHERE status = 'committed' AND cod_conta_contabil_pn IS NOT NULL AND sk_hierarquia_dre IS NOT NULL
    GROUP BY 1, 2
),
after_b AS (
    SELECT cod_conta_contabil_pn AS a, sk_hierarquia_dre AS k, coalesce(sum(saldo), 0) AS balance
    FROM ledger_book
    WHERE status IN ('committed', 'pending') AND cod_conta_contabil_pn IS NOT NULL AND sk_hierarquia_dre IS NOT NULL
    GROUP BY 1, 2
),
r AS MATERIALIZED (
    SELECT * FROM dre_hierarchy
    WHERE sg_grupo_principal_dre = 'DRG' AND id_nivel_dre <= 4
      AND ds_grupo_nivel_dre IS NOT NULL AND id_ordem_prm IS NOT NULL
),
t AS (
    SELECT r.ds_grupo_nivel_dre AS line_label, r.id_ordem_prm AS line_order, r.id_nivel_dre AS level,
           CAST(coalesce(sum(x.balance), 0) AS DECIMAL(38, 2)) AS before,
           CAST(coalesce(sum(y.balance), 0) AS DECIMAL(38, 2)) AS after
    FROM r
    LEFT JOIN before_b x ON x.a = r.cd_conta_contabil_dre AND x.k = r.sk_hierarquia_dre
    LEFT JOIN after_b y ON y.a = r.cd_conta_contabil_dre AND y.k = r.sk_hierarquia_dre
    GROUP BY 1, 2, 3
)
SELECT line_label, line_order, level, before, after, CAST(after - before AS DECIMAL(38, 2)) AS change
FROM t
