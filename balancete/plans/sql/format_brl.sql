-- Every ledger amount as Brazilian currency text.
SELECT entry_id,
       CASE WHEN saldo IS NULL THEN NULL ELSE
       'R$ ' || CASE WHEN saldo < 0 THEN '-' ELSE '' END
             || replace(format('{:,}', CAST(trunc(abs(saldo)) AS HUGEINT)), ',', '.')
             || ',' || lpad(CAST(CAST(abs(saldo) * 100 AS HUGEINT) % 100 AS VARCHAR), 2, '0') END AS saldo_brl
FROM ledger_book
