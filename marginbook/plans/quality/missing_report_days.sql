WITH holes AS (
    SELECT side, company_id, warehouse_base_id, title_id, c.target_date AS missing_date
    FROM reports r, calendar c
    WHERE r.target_date BETWEEN '2024-08-22' AND '2024-09-20'
        AND c.target_date BETWEEN '2024-08-22' AND '2024-09-20'
    EXCEPT
    SELECT side, company_id, warehouse_base_id, title_id, target_date FROM reports
)
SELECT holes.*, max(target_date) FILTER (target_date < missing_date) AS previous_date
FROM holes
JOIN reports USING (side, company_id, warehouse_base_id, title_id)
GROUP BY ALL
