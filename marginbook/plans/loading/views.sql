uploads AS (
    SELECT DISTINCT *,
        if(regexp_full_match(target_date, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d')
            AND target_date >= '0001',
            try_cast(replace(target_date, '/', '-') AS DATE), NULL) AS day
    FROM report_uploads
),
upload_entries AS (
    SELECT upload_id, line_no, entry.size AS size_text,
        CASE WHEN entry.quantity IS NULL THEN 0
            WHEN regexp_full_match(entry.quantity, '-?\d+')
            THEN try_cast(entry.quantity AS INT) END AS quantity,
        CASE WHEN entry.price IS NULL THEN 0::DECIMAL(9, 3)
            WHEN regexp_full_match(entry.price, '-?\d+(\.\d+)?')
            THEN try_cast(try_cast(entry.price AS DECIMAL(38, 3)) AS DECIMAL(9, 3)) END AS price,
        CASE WHEN entry.amount IS NULL THEN 0::DECIMAL(13, 3)
            WHEN regexp_full_match(entry.amount, '-?\d+(\.\d+)?')
            THEN try_cast(try_cast(entry.amount AS DECIMAL(38, 3)) AS DECIMAL(13, 3)) END AS amount
    FROM (
        SELECT upload_id, generate_subscripts(entries, 1)::INT AS line_no, unnest(entries) AS entry
        FROM uploads
    )
),
screened_uploads AS (
    SELECT u.upload_id, batch_id, coalesce(u.side, '') AS side, u.company_id, u.warehouse_base_id,
        day AS target_date, title_id, received_at,
        coalesce(len(u.entries), 0) AS item_count, coalesce(total_amount, 0) AS total_amount,
        CASE WHEN coalesce(u.side, '') NOT IN ('sales', 'cost') OR day IS NULL OR broken
                THEN 'malformed'
            WHEN o.company_id IS NULL OR title_id IS NULL THEN 'orphan' END AS fault
    FROM uploads u
    LEFT JOIN org_names o ON o.company_id = u.company_id
        AND o.warehouse_base_id = u.warehouse_base_id
    LEFT JOIN titles t ON t.side = u.side AND t.title_key = lower(strip_accents(u.title_code))
    LEFT JOIN (
        SELECT upload_id, sum(amount) AS total_amount,
            bool_or(length(size_text) > 16 OR quantity IS NULL OR price IS NULL OR amount IS NULL)
                AS broken
        FROM upload_entries
        GROUP BY ALL
    ) e ON e.upload_id = u.upload_id
)
