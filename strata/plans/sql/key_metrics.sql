SELECT 'total_sales' AS measure, CAST(sum(sales_amount) AS DOUBLE) AS totals FROM fact_sales
UNION ALL SELECT 'total_quantity', CAST(sum(quantity) AS DOUBLE) FROM fact_sales
UNION ALL SELECT 'average_price', avg(price) FROM fact_sales
UNION ALL SELECT 'number_of_orders', CAST(count(DISTINCT order_number) AS DOUBLE) FROM fact_sales
UNION ALL SELECT 'number_of_products', CAST(count(DISTINCT product_key) AS DOUBLE) FROM fact_sales
UNION ALL SELECT 'number_of_customers', CAST(count(*) AS DOUBLE) FROM dim_customers
UNION ALL SELECT 'number_of_customers_that_placed_an_order', CAST(count(DISTINCT customer_key) AS DOUBLE) FROM fact_sales
