-- Every hierarchy row with the saved balance of its (account, key) pair.
WITH balances AS (
    SELECT cod_conta_contabil_pn AS a, sk_hierarquia_dre AS k,
           CAST(coalesce(sum(saldo), 0) AS DECIMAL(28, 2)) AS balance
    FROM ledger_book
    WHERE status = 'committed' AND cod_conta_contabil_pn IS NOT NULL AND sk_hierarquia_dre IS NOT NULL
    GROUP BY 1, 2
)
SELECT h.source_pos, h.sk_hierarquia_dre, h.cd_conta_contabil_dre, h.cd_centro_custo_dre,
       h.sg_grupo_principal_dre, h.id_nivel_dre, h.id_ordem_prm, h.ds_grupo_nivel_dre, b.balance
FROM dre_hierarchy h
LEFT JOIN balances b ON b.a = h.cd_conta_contabil_dre AND b.k = h.sk_hierarquia_dre
