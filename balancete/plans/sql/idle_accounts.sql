-- Hierarchy accounts that no ledger entry uses.
SELECT cd_conta_contabil_dre AS account_code, CAST(count(*) AS BIGINT) AS hierarchy_rows
FROM dre_hierarchy
WHERE cd_conta_contabil_dre IS NOT NULL
  AND cd_conta_contabil_dre NOT IN (SELECT cod_conta_contabil_pn FROM ledger_book WHERE cod_conta_contabil_pn IS NOT NULL)
GROUP BY 1
