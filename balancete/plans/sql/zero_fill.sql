-- Every hierarchy row's balance, zero when its pair has none.
WITH balances AS (
    SELECT cod_conta_contabil_pn AS a, sk_hierarquia_dre AS k, coalesce(sum(saldo), 0) AS balance
    FROM ledger_book
    WHERE status = 'committed' AND cod_conta_contabil_pn IS NOT NULL AND sk_hierarquia_dre IS NOT NULL
    GROUP BY 1, 2
)
SELECT h.source_pos, CAST(coalesce(b.balance, 0) AS DECIMAL(28, 2)) AS balance
FROM dre_hierarchy h
LEFT JOIN balances b ON b.a = h.cd_conta_contabil_dre AND b.k = h.sk_hierarquia_dre
