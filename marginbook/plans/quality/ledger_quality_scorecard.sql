WITH recent AS (
    SELECT *, min(target_date) OVER series AS first_date, max(target_date) OVER series AS last_date
    FROM reports
    WHERE target_date BETWEEN '2024-08-22' AND '2024-09-20'
    WINDOW series AS (PARTITION BY side, company_id, warehouse_base_id, title_id)
),
expected AS (
    SELECT DISTINCT side, company_id, warehouse_base_id, title_id, calendar.target_date
    FROM recent
    JOIN calendar ON calendar.target_date BETWEEN first_date AND last_date
        AND dayofweek(calendar.target_date) = dayofweek(recent.target_date)
),
metrics AS (
    SELECT side, 'delay' AS metric, 2 AS warning_at, 6 AS error_at,
        greatest(epoch(TIMESTAMP '2024-09-21 06:00:00' - max(updated_at)), 0) / 3600 AS metric_value
    FROM (SELECT side, updated_at FROM reports UNION ALL SELECT side, updated_at FROM items)
    GROUP BY side
    UNION ALL
    SELECT side, 'missing', 5, 10, 100 - 100 * (SELECT count(*) FROM recent WHERE side = sides.side)
        / nullif((SELECT count(*) FROM expected WHERE side = sides.side), 0)
    FROM (SELECT DISTINCT side FROM reports) AS sides
    UNION ALL
    SELECT side, 'outliers', 1, 5,
        100 * count(*) FILTER (amount NOT BETWEEN 0 AND 1000000) / count(*)
    FROM items
    GROUP BY side
    UNION ALL
    SELECT side, 'duplicates', 0.1, 1,
        100 * (count(*) - count(DISTINCT (report_id, size, quantity, price, amount))) / count(*)
    FROM items
    GROUP BY side
)
SELECT side, metric, metric_value,
    CASE WHEN metric_value IS NULL THEN 'unknown' WHEN metric_value >= error_at THEN 'error'
        WHEN metric_value >= warning_at THEN 'warning' ELSE 'ok' END AS status
FROM metrics
