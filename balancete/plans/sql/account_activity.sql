-- Per account: saved entries, NULL amounts, amount, first and last entry dates.
SELECT cod_conta_contabil_pn AS account_code, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE saldo IS NULL) AS BIGINT) AS null_amounts,
       CAST(coalesce(sum(saldo), 0) AS DECIMAL(28, 2)) AS amount, min(data) AS first_date, max(data) AS last_date
FROM ledger_book
WHERE status = 'committed' AND cod_conta_contabil_pn IS NOT NULL
GROUP BY 1
