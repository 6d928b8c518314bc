SELECT warehouse_base_id, date_trunc('hour', coalesce(posted_at, received_at)) AS hour_start,
    count(*) AS posting_count,
    sum(sales) AS sales_amount, sum(cost) AS cost_amount, sum(sales - cost) AS profit_amount
FROM counted_postings
GROUP BY ALL
