WITH coded AS (
    SELECT side, report_id, company_id, warehouse_base_id, target_date,
        lower(title_code) AS title_code, sum(sales + cost) AS amount
    FROM entries
    WHERE title_code IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM coded a
ANTI JOIN coded b ON a.side != b.side AND a.company_id = b.company_id
    AND a.warehouse_base_id = b.warehouse_base_id AND a.target_date = b.target_date
    AND a.title_code = b.title_code
