-- Saved entries under each statement line that names their account and key.
SELECT h.ds_grupo_nivel_dre AS line_label, h.id_ordem_prm AS line_order, h.id_nivel_dre AS level, l.entry_id, count(*) AS times,
       CAST(coalesce(count(*) * any_value(l.saldo), 0) AS DECIMAL(28, 2)) AS amount
FROM ledger_book l JOIN dre_hierarchy h ON h.cd_conta_contabil_dre = l.cod_conta_contabil_pn AND h.sk_hierarquia_dre = l.sk_hierarquia_dre
WHERE l.status = 'committed' AND h.sg_grupo_principal_dre = 'DRG' AND h.id_nivel_dre <= 4
  AND h.ds_grupo_nivel_dre IS NOT NULL AND h.id_ordem_prm IS NOT NULL
GROUP BY 1, 2, 3, 4
