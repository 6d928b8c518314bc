WITH counted AS (
    SELECT lookup_key,
        (SELECT count(*) FROM sales_daily_reports WHERE company_id = lookup_key)
            * (SELECT count(*) FROM cost_daily_reports WHERE company_id = lookup_key) AS pair_count,
        (SELECT min(id) FROM cost_daily_reports WHERE company_id = lookup_key) AS first_id
    FROM (SELECT DISTINCT company_id AS lookup_key FROM report_uploads WHERE company_id IS NOT NULL)
)
SELECT lookup_key, pair_count > 0 AS found, pair_count,
    id AS cost_report_id, warehouse_base_id, target_date, cost_account_title_id
FROM counted
LEFT JOIN cost_daily_reports ON id = if(pair_count > 0, first_id, NULL)
