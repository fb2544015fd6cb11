-- The statement after dropping unsaved entries, applying all deletions and posting every valid request.
WITH hierarchy AS MATERIALIZED (SELECT * FROM dre_hierarchy),
saved AS (
    SELECT cod_conta_contabil_pn AS account, sk_hierarquia_dre AS key, saldo
    FROM ledger_book WHERE status = 'committed' AND entry_id NOT IN (SELECT entry_id FROM entry_deletions)
    UNION ALL
    SELECT r.cod_conta_contabil_pn, r.sk_hierarquia_dre, CAST(round(CAST(CAST(r.saldo AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))
    FROM entry_requests r
    WHERE r.cod_centro_custo <> 'Selecione' AND r.cod_conta_contabil_pn <> 'Selecione'
      AND EXISTS (SELECT 1 FROM hierarchy h WHERE h.cd_centro_custo_dre = r.cod_centro_custo
                  AND h.cd_conta_contabil_dre = r.cod_conta_contabil_pn AND h.sk_hierarquia_dre = r.sk_hierarquia_dre)
),
balances AS (
    SELECT account, key, coalesce(sum(saldo), 0) AS balance FROM saved
    WHERE account IS NOT NULL AND key IS NOT NULL GROUP BY 1, 2
)
SELECT h.ds_grupo_nivel_dre AS line_label, h.id_ordem_prm AS line_order, h.id_nivel_dre AS level,
       CAST(coalesce(sum(b.balance), 0) AS DECIMAL(38, 2)) AS total
FROM hierarchy h LEFT JOIN balances b ON b.account = h.cd_conta_contabil_dre AND b.key = h.sk_hierarquia_dre
WHERE h.sg_grupo_principal_dre = 'DRG' AND h.id_nivel_dre <= 4 AND h.ds_grupo_nivel_dre IS NOT NULL AND h.id_ordem_prm IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY line_order, line_label, level
