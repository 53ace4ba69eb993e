WITH c AS (
    SELECT customer_key, sum(sales_amount) AS spend,
           12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date))
           - CASE WHEN day(max(order_date)) < day(min(order_date)) THEN 1 ELSE 0 END AS lifespan
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY customer_key)
SELECT CASE WHEN lifespan >= 12 AND spend > 5000 THEN 'VIP' WHEN lifespan >= 12 AND spend <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_type,
       count(customer_key) AS number_of_customers
FROM c GROUP BY 1
