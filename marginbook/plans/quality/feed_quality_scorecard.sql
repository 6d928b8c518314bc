WITH postings AS (
    SELECT *, count(*) AS copies, epoch_us(received_at) - epoch_us(posted_at) AS micros
    FROM ledger_postings
    GROUP BY ALL
),
days AS (
    SELECT received_at::DATE AS received_date, [
        avg(if(micros < 0, 0, micros)) / 3600e6,
        100 * count(*) FILTER (
            side IS NULL OR company_id IS NULL OR warehouse_base_id IS NULL
            OR target_date IS NULL OR title_code IS NULL OR amount IS NULL
        ) / count(*),
        100 * count(*) FILTER (amount NOT BETWEEN 0 AND 1000000) / count(*),
        100 * sum(copies - 1) / sum(copies)
    ] AS figures
    FROM postings
    GROUP BY ALL
)
SELECT received_date, metric, figures[place] AS metric_value,
    CASE WHEN metric_value IS NULL THEN 'unknown' WHEN metric_value >= error_at THEN 'error'
        WHEN metric_value >= warning_at THEN 'warning' ELSE 'ok' END AS status
FROM days, (
    VALUES (1, 'delay', 2, 6), (2, 'missing', 5, 10), (3, 'outliers', 1, 5),
        (4, 'duplicates', 0.1, 1)
) AS metrics(place, metric, warning_at, error_at)
