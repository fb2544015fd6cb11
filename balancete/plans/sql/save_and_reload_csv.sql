-- Every ledger entry as a saved one, as it comes back from CSV files: empty text is missing.
SELECT 'committed' AS status, data AS entry_date, sk_hierarquia_dre AS hierarchy_key, nullif(cod_conta_contabil_pn, '') AS account_code,
       nullif(desc_conta_contabil_pn, '') AS account_desc, nullif(cod_centro_custo, '') AS cost_center, saldo AS amount
FROM ledger_book
