SELECT company_id, strftime(target_date, '%Y-%m') AS target_month,
    count(*) FILTER (sales > 100000) AS capped_items, count(*) FILTER (sales < 0) AS zeroed_items,
    sum(sales - cost) AS profit_before,
    sum(least(greatest(sales, 0), 100000) - cost) AS profit_after,
    profit_after - profit_before AS profit_change
FROM entries
GROUP BY 1, 2
HAVING capped_items + zeroed_items > 0
