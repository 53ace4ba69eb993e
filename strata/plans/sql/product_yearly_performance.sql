WITH y AS (
    SELECT CAST(year(f.order_date) AS INTEGER) AS date_year, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS s
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
w AS (
    SELECT *, lag(s) OVER (PARTITION BY product_name ORDER BY date_year) AS prev,
           sum(s) OVER (PARTITION BY product_name) AS total, count(s) OVER (PARTITION BY product_name) AS n
    FROM y),
d AS (
    SELECT *, CASE WHEN n = 0 THEN NULL ELSE
              sign(s * n - total) * ((2 * abs(CAST(s * n - total AS HUGEINT)) + n) // (2 * n)) END AS diff
    FROM w)
SELECT date_year, product_name, s AS current_sales, prev AS previous_year_sales,
       CAST(CASE WHEN n = 0 THEN NULL ELSE sign(total) * ((2 * abs(CAST(total AS HUGEINT)) + n) // (2 * n)) END AS BIGINT) AS product_avg_sales,
       CAST(diff AS BIGINT) AS sales_average_performance,
       CASE WHEN diff > 0 THEN 'Above Average' WHEN diff < 0 THEN 'Below Average' WHEN diff = 0 THEN 'Average' END AS avg_performance_indicator,
       CASE WHEN prev IS NULL OR prev = 0 OR s IS NULL THEN NULL ELSE
            CAST(sign(s * prev) * ((2 * abs(CAST(s AS HUGEINT)) * 100000 + abs(prev)) // (2 * abs(prev))) / 100000 AS DECIMAL(38,5)) END AS growth_factor
FROM d
