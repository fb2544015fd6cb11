-- Dense ids from 0: saved entries first, each group by entry id.
SELECT entry_id,
       CAST(row_number() OVER (ORDER BY CASE WHEN status = 'committed' THEN 0 ELSE 1 END, entry_id) - 1 AS BIGINT) AS row_id
FROM ledger_book
