-- Number of staged entries.
SELECT CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending FROM ledger_book
