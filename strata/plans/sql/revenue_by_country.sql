SELECT c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT f.order_number) AS total_orders, count(DISTINCT f.customer_key) AS total_customers
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY 1
