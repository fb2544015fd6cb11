-- Per entry month: saved entries booked more than 5 days after the month closed.
SELECT CAST(date_trunc('month', data) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS late_entries,
       CAST(coalesce(sum(saldo), 0) AS DECIMAL(38, 2)) AS late_amount,
       CAST(max(CAST(created_at AS DATE) - data) AS INTEGER) AS max_delay_days
FROM ledger_book
WHERE status = 'committed' AND data IS NOT NULL AND created_at IS NOT NULL
  AND CAST(created_at AS DATE) > last_day(data) + 5
GROUP BY 1
