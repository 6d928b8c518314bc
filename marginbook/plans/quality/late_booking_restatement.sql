SELECT company_id, strftime(target_date, '%Y-%m') AS target_month,
    sum(if(late, 0, sales - cost)) AS profit_at_close, count(*) FILTER (late) AS late_items,
    sum(if(late, sales, 0)) AS late_sales, sum(if(late, cost, 0)) AS late_cost,
    sum(sales - cost) AS profit_now
FROM (SELECT *, created_at > last_day(target_date) + INTERVAL 33 HOUR AS late FROM entries)
WHERE target_date < '2024-09-01'
GROUP BY ALL
