WITH checks AS (
    SELECT check_time
    FROM generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2024-10-01', INTERVAL 1 HOUR)
        AS hours(check_time)
    WHERE hour(check_time) BETWEEN 9 AND 17 AND isodow(check_time) <= 5
), org_days AS (
    SELECT check_time, company_id, warehouse_base_id, target_date, sum(sales - cost) AS profit
    FROM checks
    JOIN counted_postings ON received_at <= check_time
        AND target_date BETWEEN check_time::DATE - 6 AND check_time::DATE
    GROUP BY ALL
), orgs AS (
    SELECT check_time, company_id, warehouse_base_id, sum(profit) AS total,
        if(count(*) < 7, least(min(profit), 0), min(profit)) AS lowest
    FROM org_days
    GROUP BY ALL
)
SELECT check_time, count(total) AS org_count, sum(total) / (7 * org_count) AS avg_profit,
    min(lowest) AS min_profit,
    CASE WHEN org_count = 0 THEN 'NO_DATA'
        WHEN sum(total) < 7 * org_count * 5000 THEN 'CRITICAL'
        WHEN sum(total) < 7 * org_count * 15000 THEN 'WARNING'
        WHEN min_profit < 10000 THEN 'INFO' ELSE 'NORMAL' END AS alert_level,
    NOT EXISTS (
        FROM ledger_postings
        WHERE received_at <= check_time AND received_at > check_time - INTERVAL 2 HOUR
    ) AS feed_silent
FROM checks
LEFT JOIN orgs USING (check_time)
GROUP BY check_time
