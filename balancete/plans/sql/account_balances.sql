-- Saved balance per (account, hierarchy key).
SELECT cod_conta_contabil_pn AS account_code,
       sk_hierarquia_dre AS hierarchy_key,
       CAST(coalesce(sum(saldo), 0) AS DECIMAL(28, 2)) AS balance
FROM ledger_book
WHERE status = 'committed'
  AND cod_conta_contabil_pn IS NOT NULL
  AND sk_hierarquia_dre IS NOT NULL
GROUP BY 1, 2
