-- Lines whose monthly total differs from the one reported five days after the month's end.
WITH entries AS (
    SELECT CAST(date_trunc('month', data) AS DATE) AS month, cod_conta_contabil_pn AS a, sk_hierarquia_dre AS k, saldo,
           created_at <= date_trunc('month', data) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS in_time
    FROM ledger_book WHERE status = 'committed'
),
balances AS (SELECT month, a, k, sum(saldo) FILTER (in_time) AS reported, sum(saldo) AS current FROM entries GROUP BY 1, 2, 3),
totals AS (
    SELECT b.month, r.ds_grupo_nivel_dre AS line_label, r.id_ordem_prm AS line_order, r.id_nivel_dre AS level,
           CAST(coalesce(sum(b.reported), 0) AS DECIMAL(38, 2)) AS reported, CAST(coalesce(sum(b.current), 0) AS DECIMAL(38, 2)) AS current
    FROM dre_hierarchy r JOIN balances b ON b.a = r.cd_conta_contabil_dre AND b.k = r.sk_hierarquia_dre
    WHERE r.sg_grupo_principal_dre = 'DRG' AND r.id_nivel_dre <= 4 AND r.ds_grupo_nivel_dre IS NOT NULL AND r.id_ordem_prm IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT *, current - reported AS change FROM totals WHERE reported <> current
