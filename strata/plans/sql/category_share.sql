WITH c AS (
    SELECT p.category AS product_category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1),
g AS (SELECT *, CAST(sum(total_sales) OVER () AS BIGINT) AS gross_revenue FROM c)
SELECT product_category, gross_revenue, total_sales,
       coalesce(CASE WHEN gross_revenue IS NULL OR gross_revenue = 0 OR total_sales IS NULL THEN NULL ELSE
            CAST(CAST(sign(total_sales * gross_revenue) * ((2 * abs(CAST(total_sales AS HUGEINT)) * 10000 + abs(gross_revenue))
                 // (2 * abs(gross_revenue))) / 100 AS DECIMAL(38,2)) AS VARCHAR) END, '') || '%' AS category_percent_contribution
FROM g
