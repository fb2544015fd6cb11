-- Ids and statuses of entries not selected for deletion.
SELECT entry_id, status FROM ledger_book l
WHERE NOT EXISTS (SELECT 1 FROM entry_deletions d WHERE d.entry_id = l.entry_id)
