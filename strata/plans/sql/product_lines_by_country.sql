SELECT c.country, p.product_name, count(f.product_key) AS number_of_products
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key GROUP BY 1, 2
