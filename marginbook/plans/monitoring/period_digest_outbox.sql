WITH exact AS (
    -- Thousandths of a yen per day, and for the whole period under a null date.
    SELECT company_id, warehouse_base_id, target_date,
        (coalesce(sum(sales_amount), 0) * 1000)::HUGEINT AS s,
        (coalesce(sum(cost_amount), 0) * 1000)::HUGEINT AS c
    FROM (
        SELECT DISTINCT company_id, warehouse_base_id
        FROM daily
        WHERE target_date BETWEEN '2024-09-01' AND '2024-09-20'
    )
    JOIN calendar ON calendar.target_date BETWEEN '2024-09-01' AND '2024-09-20'
    LEFT JOIN daily USING (company_id, warehouse_base_id, target_date)
    GROUP BY company_id, warehouse_base_id, ROLLUP (target_date)
),
rounded AS (
    -- Each [numerator, denominator] is rounded half to even in whole numbers.
    SELECT *, [
        sign(f[1]) * ((2 * abs(f[1]) + f[2]) // (2 * f[2])
            - ((2 * abs(f[1])) % (4 * f[2]) = f[2])::INT)
        FOR f IN [[s, 1000], [c, 1000], [s - c, 1000], if(s > 0, [(s - c) * 10000, s], [0, 1])]
    ]::BIGINT[] AS whole, (whole[4] * 0.01)::VARCHAR AS margin
    FROM exact
),
lines AS (
    SELECT company_id, warehouse_base_id, string_agg(
        format('{:<10} {:>12} {:>12} {:>12} {:>7}%',
            strftime(target_date, '%m-%d'), whole[1], whole[2], whole[3], margin),
        chr(10) ORDER BY target_date
    ) AS daily_lines
    FROM rounded
    WHERE target_date >= '2024-09-11'
    GROUP BY ALL
)
SELECT company_id, warehouse_base_id, company_name, warehouse_name,
    format('¥{:,}', whole[1]) AS sales_text, format('¥{:,}', whole[2]) AS cost_text,
    format('¥{:,}', whole[3]) AS profit_text, margin || '%' AS margin_text, daily_lines
FROM rounded
JOIN lines USING (company_id, warehouse_base_id)
JOIN org_names USING (company_id, warehouse_base_id)
WHERE target_date IS NULL
