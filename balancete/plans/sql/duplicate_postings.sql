-- Groups of entries equal in every business field.
SELECT min(entry_id) AS first_entry_id, CAST(count(*) AS BIGINT) AS entries, list_sort(list(entry_id)) AS entry_ids
FROM ledger_book
GROUP BY data, sk_hierarquia_dre, cod_conta_contabil_pn, desc_conta_contabil_pn, cod_centro_custo, saldo
HAVING count(*) >= 2
