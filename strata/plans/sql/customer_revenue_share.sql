WITH c AS (
    SELECT customer_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
    FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key),
r AS (SELECT *, row_number() OVER w AS revenue_rank, CAST(sum(total_sales) OVER w AS BIGINT) AS cumulative_sales
      FROM c WINDOW w AS (ORDER BY total_sales DESC, customer_key))
SELECT customer_key, customer_number, total_sales, revenue_rank, cumulative_sales,
       CAST(cumulative_sales AS DOUBLE) / nullif((SELECT sum(total_sales) FROM c), 0) * 100 AS cumulative_share
FROM r JOIN dim_customers USING (customer_key)
