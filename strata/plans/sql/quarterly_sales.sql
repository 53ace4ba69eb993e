WITH q AS (
    SELECT CAST(year(order_date) AS INTEGER) AS date_year, CAST(quarter(order_date) AS INTEGER) AS date_quarter,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT q.date_year, q.date_quarter, q.total_sales, q.total_customers, p.total_sales AS prior_year_sales,
       CASE WHEN p.total_sales IS NULL OR p.total_sales = 0 OR q.total_sales IS NULL THEN NULL
            ELSE CAST(sign((q.total_sales - p.total_sales) * p.total_sales)
                      * ((2 * abs(CAST(q.total_sales - p.total_sales AS HUGEINT)) * 10000 + abs(p.total_sales))
                         // (2 * abs(p.total_sales))) / 100 AS DECIMAL(38,2)) END AS yoy_growth_rate
FROM q LEFT JOIN q p ON p.date_quarter = q.date_quarter AND p.date_year = q.date_year - 1
