WITH days AS (
    SELECT *, (company_name, warehouse_name, company_id, warehouse_base_id) AS org,
        format('{:,}円 ({})', trunc(profit_amount)::BIGINT, strftime(target_date, '%m/%d')) AS dated
    FROM trend_series
    JOIN org_names USING (company_id, warehouse_base_id)
),
overall AS (
    SELECT [
        format('{:,}円', trunc(sum(profit_amount))::BIGINT),
        format('{:,}円', trunc(sum(profit_amount))::BIGINT // count(*)),
        first(dated ORDER BY profit_amount DESC, org, target_date),
        first(dated ORDER BY profit_amount, org, target_date),
        count(DISTINCT org)::VARCHAR
    ] AS figures
    FROM days
    HAVING count(*) > 0
)
SELECT 1 AS attachment_no, unnest([1, 2, 3, 4, 5]) AS field_no,
    unnest(['合計粗利', '平均粗利', '最大粗利', '最小粗利', '対象組織数']) AS title, unnest(figures) AS value
FROM overall
UNION ALL
SELECT 2, row_number() OVER (ORDER BY sum(profit_amount) DESC, org)::INT AS place, place || '位',
    format('{} - {}: {:,}円', company_name, warehouse_name, trunc(sum(profit_amount))::BIGINT)
FROM days
GROUP BY org, company_name, warehouse_name
QUALIFY place <= 3 AND count(*) OVER () > 1
