SELECT p.product_line, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(*) AS line_count
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1, 2
