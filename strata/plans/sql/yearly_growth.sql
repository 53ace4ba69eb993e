WITH y AS (
    SELECT CAST(year(order_date) AS INTEGER) AS date_year, CAST(sum(sales_amount) AS BIGINT) AS s, avg(price) AS m
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1),
w AS (
    SELECT date_year, s, m, lag(s) OVER (ORDER BY date_year) AS p, sum(s) OVER () AS total,
           sum(s) OVER (ORDER BY date_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
           avg(m) OVER (ORDER BY date_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS moving_average_price
    FROM y)
SELECT date_year, s AS sales_amount_by_year,
       CASE WHEN p IS NULL OR p = 0 OR s IS NULL THEN NULL ELSE
            CAST(sign(s * p) * ((2 * abs(CAST(s AS HUGEINT)) * 100000 + abs(p)) // (2 * abs(p))) / 100000 AS DECIMAL(38,5)) END AS growth_factor,
       CASE WHEN p IS NULL OR p = 0 OR s IS NULL THEN NULL ELSE
            CAST(sign((s - p) * p) * ((2 * abs(CAST(s - p AS HUGEINT)) * 10000 + abs(p)) // (2 * abs(p))) / 100 AS DECIMAL(38,2)) END AS growth_rate,
       CAST(total AS BIGINT) AS total_gross_revenue,
       CASE WHEN total IS NULL OR total = 0 OR s IS NULL THEN NULL ELSE
            CAST(sign(s * total) * ((2 * abs(CAST(s AS HUGEINT)) * 10000 + abs(total)) // (2 * abs(total))) / 100 AS DECIMAL(38,2)) END
            AS sales_percentage_contribution_to_gross_revenue,
       CAST(running_total AS BIGINT) AS running_total, moving_average_price
FROM w
