-- Which deletion requests removed an entry, repeated an earlier request, or named no entry.
WITH ranked AS (
    SELECT d.deletion_id, d.entry_id,
           row_number() OVER (PARTITION BY d.entry_id ORDER BY d.requested_at, d.deletion_id) AS n
    FROM entry_deletions d
)
SELECT r.deletion_id, r.entry_id,
       CASE WHEN l.entry_id IS NULL THEN 'unknown' WHEN r.n = 1 THEN 'deleted' ELSE 'repeated' END AS outcome,
       l.status
FROM ranked r LEFT JOIN ledger_book l ON l.entry_id = r.entry_id
