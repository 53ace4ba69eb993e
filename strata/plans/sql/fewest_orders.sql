SELECT coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS customer_name,
       count(DISTINCT f.order_number) AS number_of_orders_by_customer
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY 1
ORDER BY number_of_orders_by_customer ASC, customer_name ASC LIMIT 3
