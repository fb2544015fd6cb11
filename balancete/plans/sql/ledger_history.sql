-- Entries that differ from the version before: staged, saved, deleted, and back to staged.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY submitted_at, request_id) + (SELECT coalesce(max(entry_id), -1) FROM ledger_book) AS entry_id
    FROM entry_requests r
    WHERE r.cod_centro_custo <> 'Selecione' AND r.cod_conta_contabil_pn <> 'Selecione'
      AND EXISTS (SELECT 1 FROM dre_hierarchy h WHERE h.cd_centro_custo_dre = r.cod_centro_custo
                  AND h.cd_conta_contabil_dre = r.cod_conta_contabil_pn AND h.sk_hierarquia_dre = r.sk_hierarquia_dre)
),
v0 AS (SELECT entry_id, status FROM ledger_book),
v1 AS (SELECT * FROM v0 UNION ALL SELECT entry_id, 'pending' FROM numbered),
v2 AS (SELECT entry_id, CASE WHEN status = 'pending' THEN 'committed' ELSE status END AS status FROM v1),
v3 AS (SELECT * FROM v2 WHERE entry_id NOT IN (SELECT entry_id FROM entry_deletions)),
steps AS (
    SELECT 1 AS version, coalesce(a.entry_id, b.entry_id) AS entry_id, a.entry_id AS a, b.entry_id AS b, a.status AS old_status, b.status AS new_status
    FROM v0 a FULL JOIN v1 b ON a.entry_id = b.entry_id
    UNION ALL
    SELECT 2, coalesce(a.entry_id, b.entry_id), a.entry_id, b.entry_id, a.status, b.status FROM v1 a FULL JOIN v2 b ON a.entry_id = b.entry_id
    UNION ALL
    SELECT 3, coalesce(a.entry_id, b.entry_id), a.entry_id, b.entry_id, a.status, b.status FROM v2 a FULL JOIN v3 b ON a.entry_id = b.entry_id
    UNION ALL
    SELECT 4, coalesce(a.entry_id, b.entry_id), a.entry_id, b.entry_id, a.status, b.status FROM v3 a FULL JOIN v1 b ON a.entry_id = b.entry_id
)
SELECT version, entry_id, CASE WHEN a IS NULL THEN 'added' WHEN b IS NULL THEN 'removed' ELSE 'changed' END AS change, old_status, new_status
FROM steps WHERE a IS NULL OR b IS NULL OR old_status IS DISTINCT FROM new_status
