WITH org_months AS (
    SELECT company_id, warehouse_base_id, date_trunc('month', target_date)::DATE AS month,
        bool_or(side = 'sales') AS active, sum(sales) AS sales, sum(sales - cost) AS profit
    FROM entries
    WHERE target_date < '2024-09-01'
    GROUP BY ALL
), lives AS (
    SELECT *, unnest(generate_series(cohort, DATE '2024-08-01', INTERVAL 1 MONTH))::DATE AS month
    FROM (
        SELECT company_id, warehouse_base_id, min(month) AS cohort
        FROM org_months WHERE active GROUP BY ALL
    )
), followed AS (
    SELECT cohort, month, sales, profit, coalesce(active, false) AS now,
        lag(now, 1, false) OVER (PARTITION BY company_id, warehouse_base_id ORDER BY month) AS earlier
    FROM lives
    LEFT JOIN org_months USING (company_id, warehouse_base_id, month)
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, strftime(month, '%Y-%m') AS target_month,
    datediff('month', cohort, month)::INT AS months_since, count(*) AS cohort_size,
    count(*) FILTER (now) AS active_orgs, 100 * active_orgs / cohort_size AS retention_pct,
    count(*) FILTER (earlier AND NOT now) AS lost_orgs,
    count(*) FILTER (now AND NOT earlier AND month > cohort) AS returned_orgs,
    coalesce(sum(sales), 0) AS sales_amount, coalesce(sum(profit), 0) AS profit_amount,
    sum(profit_amount) OVER (PARTITION BY cohort ORDER BY month) AS cumulative_profit
FROM followed
GROUP BY cohort, month
