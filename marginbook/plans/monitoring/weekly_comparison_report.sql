WITH weeks AS (
    SELECT check_date, sum(total) AS total, sum(total) / (7 * count(*)) AS mean
    FROM org_weeks
    GROUP BY check_date
)
SELECT target_date AS run_date, week(target_date)::INT AS iso_week,
    coalesce(c.total, 0) AS current_total, c.mean AS current_avg, p.mean AS previous_avg,
    100 * (c.mean - p.mean) / nullif(abs(p.mean), 0) AS change_pct,
    CASE WHEN change_pct IS NULL THEN 'not_enough_data' WHEN change_pct > 0 THEN 'improved'
        WHEN change_pct < -5 THEN 'worse' ELSE 'flat' END AS verdict
FROM calendar
LEFT JOIN weeks c ON c.check_date = target_date
LEFT JOIN weeks p ON p.check_date = target_date - 7
WHERE isodow(target_date) = 1 AND target_date BETWEEN '2023-07-01' AND '2024-09-20'
