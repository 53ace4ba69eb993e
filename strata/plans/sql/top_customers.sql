SELECT coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS customer_name,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales_by_customer
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY 1
ORDER BY total_sales_by_customer DESC NULLS FIRST, customer_name ASC LIMIT 10
