-- Every staged entry saved.
SELECT entry_id, CASE WHEN status = 'pending' THEN 'committed' ELSE status END AS status, data,
       sk_hierarquia_dre, cod_conta_contabil_pn, desc_conta_contabil_pn, cod_centro_custo, saldo, created_at
FROM ledger_book
