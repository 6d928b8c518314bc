SELECT side, company_id,
    count(DISTINCT report_id) FILTER (gone) AS reports_deleted,
    count(item_id) FILTER (gone) AS items_deleted,
    count(DISTINCT report_id) FILTER (NOT gone) AS reports_left,
    count(item_id) FILTER (NOT gone) AS items_left,
    coalesce(sum(amount) FILTER (NOT gone), 0) AS amount_left
FROM (SELECT *, target_date BETWEEN '2024-09-14' AND '2024-09-20' AS gone FROM entries)
GROUP BY ALL
