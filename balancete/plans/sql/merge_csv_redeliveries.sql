-- One row per (file, line) of each file's latest delivery.
SELECT DISTINCT r.file_name, r.line_no, r.loaded_at, r.data_txt, r.sk_txt, r.conta_txt, r.desc_txt,
       r.centro_txt, r.saldo_txt
FROM ledger_csv_rows r
JOIN (SELECT file_name, max(loaded_at) AS loaded_at FROM ledger_csv_rows GROUP BY 1) m
  ON m.file_name = r.file_name AND m.loaded_at = r.loaded_at
