-- The ledger without the entries selected for deletion.
SELECT entry_id, status, data, sk_hierarquia_dre, cod_conta_contabil_pn, desc_conta_contabil_pn,
       cod_centro_custo, saldo, created_at
FROM ledger_book l
WHERE NOT EXISTS (SELECT 1 FROM entry_deletions d WHERE d.entry_id = l.entry_id)
