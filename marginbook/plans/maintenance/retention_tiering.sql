SELECT side,
    CASE WHEN target_date >= '2023-09-20' THEN 'active'
        WHEN target_date >= '2019-09-20' THEN 'archive'
        WHEN target_date >= '2017-09-20' THEN 'backup' ELSE 'purge' END AS tier,
    count(DISTINCT report_id) AS report_count, count(item_id) AS item_count,
    coalesce(sum(amount), 0) AS total_amount,
    min(target_date) AS first_date, max(target_date) AS last_date
FROM entries
GROUP BY ALL
