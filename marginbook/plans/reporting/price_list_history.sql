WITH days AS (
    SELECT side, company_id, warehouse_base_id, title_id, size, target_date, price AS unit_price
    FROM entries
    WHERE quantity > 0 AND price > 0 AND target_date <= '2024-09-20'
    GROUP BY side, company_id, warehouse_base_id, title_id, size, target_date, price
    QUALIFY row_number() OVER (
        PARTITION BY side, company_id, warehouse_base_id, title_id, size, target_date
        ORDER BY sum(quantity) DESC, price
    ) = 1
), runs AS (
    SELECT side, company_id, warehouse_base_id, title_id, size, min(target_date) AS first_date,
        max(target_date) AS last_date, count(*) AS day_count, unit_price, run
    FROM (
        SELECT *, row_number() OVER (
                PARTITION BY side, company_id, warehouse_base_id, title_id, size ORDER BY target_date
            ) - row_number() OVER (
                PARTITION BY side, company_id, warehouse_base_id, title_id, size, unit_price
                ORDER BY target_date
            ) AS run
        FROM days
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (run), lag(unit_price) OVER line AS previous_price,
    100 * (unit_price - previous_price) / previous_price AS change_pct,
    lead(unit_price) OVER line IS NULL AS is_latest
FROM runs
WINDOW line AS (PARTITION BY side, company_id, warehouse_base_id, title_id, size ORDER BY first_date)
