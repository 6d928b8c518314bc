SELECT side, company_id, warehouse_base_id, target_date, ledger_amount, feed_amount,
    coalesce(ledger_amount, 0) - coalesce(feed_amount, 0) AS difference,
    CASE WHEN ledger_amount IS NULL THEN 'feed_only' WHEN feed_amount IS NULL THEN 'ledger_only'
        WHEN difference = 0 THEN 'equal' ELSE 'different' END AS status
FROM (
    SELECT side, company_id, warehouse_base_id, target_date, sum(sales + cost) AS ledger_amount
    FROM entries
    GROUP BY ALL
)
FULL JOIN (
    SELECT side, company_id, warehouse_base_id, target_date, sum(amount) AS feed_amount
    FROM counted_postings
    GROUP BY ALL
) USING (side, company_id, warehouse_base_id, target_date)
WHERE target_date BETWEEN '2024-08-01' AND '2024-09-20'
