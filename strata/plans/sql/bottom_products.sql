SELECT p.product_number, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1, 2
ORDER BY total_sales ASC NULLS LAST, product_number ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5
