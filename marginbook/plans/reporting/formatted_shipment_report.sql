WITH exact AS (
    SELECT *, (sales_amount * 1000)::HUGEINT AS s, (cost_amount * 1000)::HUGEINT AS c,
        (profit_amount * 1000)::HUGEINT AS p
    FROM shipments
),
rounded AS (
    -- Each [numerator, denominator] is rounded half to even in whole numbers.
    SELECT *, [
        sign(f[1]) * ((2 * abs(f[1]) + f[2]) // (2 * f[2])
            - ((2 * abs(f[1])) % (4 * f[2]) = f[2])::INT)
        FOR f IN [[s, 1000], [c, 1000], [p, 1000], [p * 1000, greatest(s, 1)]]
    ]::BIGINT[] AS whole
    FROM exact
)
SELECT target_date, company_id, warehouse_base_id, target_date::VARCHAR AS date_label,
    if(length(company_name) <= 15, company_name, left(company_name, 12) || '...') AS company_label,
    if(length(warehouse_name) <= 10, warehouse_name, left(warehouse_name, 7) || '...')
        AS warehouse_label,
    format('¥{:,}', whole[1]) AS sales_text,
    format('¥{:,}', whole[2]) AS cost_text,
    format('¥{:,}', whole[3]) AS profit_text,
    format('¥{:,}', trunc(profit_amount)::BIGINT) AS profit_period_text,
    format('{:,}円', trunc(profit_amount)::BIGINT) AS profit_digest_text,
    if(s > 0, (whole[4] * 0.1)::VARCHAR || '%', 'N/A') AS margin_text
FROM rounded
