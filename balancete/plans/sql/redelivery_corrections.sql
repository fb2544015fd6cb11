-- Lines a file's latest delivery changed, added or removed against the delivery before it.
WITH d AS (SELECT DISTINCT file_name, loaded_at FROM ledger_csv_rows),
latest AS (SELECT file_name, max(loaded_at) AS latest_loaded_at FROM d GROUP BY 1),
prev AS (
    SELECT d.file_name, l.latest_loaded_at, max(d.loaded_at) AS previous_loaded_at
    FROM d JOIN latest l ON l.file_name = d.file_name
    WHERE d.loaded_at < l.latest_loaded_at GROUP BY 1, 2
),
lines AS (SELECT DISTINCT file_name, loaded_at, line_no, data_txt, sk_txt, conta_txt, desc_txt, centro_txt, saldo_txt
          FROM ledger_csv_rows),
o AS (SELECT l.* FROM lines l JOIN prev p ON p.file_name = l.file_name AND p.previous_loaded_at = l.loaded_at),
n AS (SELECT l.* FROM lines l JOIN prev p ON p.file_name = l.file_name AND p.latest_loaded_at = l.loaded_at)
SELECT coalesce(o.file_name, n.file_name) AS file_name, coalesce(o.line_no, n.line_no) AS line_no,
       p.previous_loaded_at, p.latest_loaded_at,
       o.saldo_txt AS previous_saldo_txt, n.saldo_txt AS latest_saldo_txt,
       CASE WHEN o.file_name IS NULL THEN 'added' WHEN n.file_name IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM o FULL OUTER JOIN n ON o.file_name = n.file_name AND o.line_no = n.line_no
JOIN prev p ON p.file_name = coalesce(o.file_name, n.file_name)
WHERE o.file_name IS NULL OR n.file_name IS NULL
   OR o.data_txt IS DISTINCT FROM n.data_txt OR o.sk_txt IS DISTINCT FROM n.sk_txt
   OR o.conta_txt IS DISTINCT FROM n.conta_txt OR o.desc_txt IS DISTINCT FROM n.desc_txt
   OR o.centro_txt IS DISTINCT FROM n.centro_txt OR o.saldo_txt IS DISTINCT FROM n.saldo_txt
