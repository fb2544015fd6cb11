-- Distinct accounts of the hierarchy, sorted.
SELECT DISTINCT cd_conta_contabil_dre AS account_code
FROM dre_hierarchy WHERE cd_conta_contabil_dre IS NOT NULL
ORDER BY account_code
