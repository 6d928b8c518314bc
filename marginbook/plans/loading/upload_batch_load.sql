WITH vetted AS (
    SELECT u.*, fault IS NULL AND (
        r.report_id IS NOT NULL OR count(*) FILTER (fault IS NULL)
            OVER (PARTITION BY side, company_id, warehouse_base_id, target_date, title_id) > 1
    ) AS duplicate
    FROM screened_uploads u
    LEFT JOIN reports r USING (side, company_id, warehouse_base_id, target_date, title_id)
)
SELECT batch_id, side, count(*) AS uploads,
    count(*) FILTER (fault = 'malformed') AS malformed,
    count(*) FILTER (fault = 'orphan') AS orphans,
    count(*) FILTER (duplicate) AS duplicates,
    malformed + orphans + duplicates = 0 AS accepted,
    if(accepted, count(*), 0) AS reports_loaded,
    if(accepted, sum(item_count), 0)::BIGINT AS items_loaded
FROM vetted
GROUP BY batch_id, side
