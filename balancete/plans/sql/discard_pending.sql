-- Only the saved entries.
SELECT entry_id, status, data, sk_hierarquia_dre, cod_conta_contabil_pn, desc_conta_contabil_pn,
       cod_centro_custo, saldo, created_at
FROM ledger_book WHERE status = 'committed'
