-- The ledger under working column names.
SELECT entry_id, status, data AS entry_date, sk_hierarquia_dre AS hierarchy_key,
       cod_conta_contabil_pn AS account_code, desc_conta_contabil_pn AS account_desc,
       cod_centro_custo AS cost_center, saldo AS amount, created_at
FROM ledger_book
