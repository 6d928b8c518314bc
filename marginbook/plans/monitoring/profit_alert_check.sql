SELECT check_date, count(*) AS org_count, sum(total) / (7 * org_count) AS avg_profit,
    min(lowest) AS min_profit,
    CASE WHEN sum(total) < 7 * org_count * 5000 THEN 'CRITICAL'
        WHEN sum(total) < 7 * org_count * 15000 THEN 'WARNING'
        WHEN min_profit < 10000 THEN 'INFO' ELSE 'NORMAL' END AS alert_level
FROM org_weeks
GROUP BY check_date
