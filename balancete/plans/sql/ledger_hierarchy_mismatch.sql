-- Saved entries whose key exists in the hierarchy but never with their account.
SELECT l.entry_id, l.sk_hierarquia_dre AS hierarchy_key, l.cod_conta_contabil_pn AS account_code, l.saldo
FROM ledger_book l
WHERE l.status = 'committed' AND l.sk_hierarquia_dre IS NOT NULL AND l.cod_conta_contabil_pn IS NOT NULL
  AND EXISTS (SELECT 1 FROM dre_hierarchy h WHERE h.sk_hierarquia_dre = l.sk_hierarquia_dre)
  AND NOT EXISTS (SELECT 1 FROM dre_hierarchy h WHERE h.sk_hierarquia_dre = l.sk_hierarquia_dre
                    AND h.cd_conta_contabil_dre = l.cod_conta_contabil_pn)
