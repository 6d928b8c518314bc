WITH marked AS (
    SELECT *, (check_date - 1, alert_level) IS DISTINCT FROM lag((check_date, alert_level))
        OVER (PARTITION BY company_id, warehouse_base_id ORDER BY check_date) AS begins
    FROM org_alerts
),
numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY company_id, warehouse_base_id ORDER BY check_date)
        AS episode
    FROM marked
)
SELECT company_id, warehouse_base_id, min(check_date) AS start_date, max(check_date) AS end_date,
    alert_level, count(*)::INT AS day_count, min(avg_profit) AS lowest_avg_profit,
    end_date = '2024-09-20' AS ongoing
FROM numbered
WHERE alert_level != 'NORMAL'
GROUP BY company_id, warehouse_base_id, episode, alert_level
