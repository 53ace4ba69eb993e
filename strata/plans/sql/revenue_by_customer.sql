SELECT c.customer_number, coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS customer_name,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY 1, 2
