WITH g AS (
    SELECT c.country, p.category, CAST(year(f.order_date) AS INTEGER) AS date_year,
           CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(DISTINCT f.order_number) AS total_orders
    FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
    LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT *, sum(total_sales) OVER (PARTITION BY date_year) AS year_total FROM g)
SELECT country, category, date_year, total_sales, total_orders,
       CASE WHEN year_total IS NULL OR year_total = 0 OR total_sales IS NULL THEN NULL ELSE
            CAST(sign(total_sales * year_total) * ((2 * abs(CAST(total_sales AS HUGEINT)) * 10000 + abs(year_total))
                 // (2 * abs(year_total))) / 100 AS DECIMAL(38,2)) END AS share_of_year
FROM t
