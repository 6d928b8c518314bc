SELECT company_id,
    lag(received_at) OVER (PARTITION BY company_id ORDER BY received_at) AS silence_start,
    received_at AS silence_end,
    (epoch_us(silence_end) - epoch_us(silence_start)) / 3600e6 AS silence_hours,
    if(silence_hours >= 6, 'error', 'warning') AS severity
FROM ledger_postings
WHERE company_id IS NOT NULL
QUALIFY silence_hours >= 2
