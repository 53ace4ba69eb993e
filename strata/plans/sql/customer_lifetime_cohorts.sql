WITH c AS (
    SELECT min(order_date) AS a, max(order_date) AS b
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY customer_key)
SELECT year(a) AS first_order_year,
       (12 * (year(b) - year(a)) + month(b) - month(a) - CASE WHEN day(b) < day(a) THEN 1 ELSE 0 END) // 12 AS lifespan_years,
       count(*) AS number_of_customers
FROM c GROUP BY ALL
