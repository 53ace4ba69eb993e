WITH b AS (SELECT DISTINCT sls_ord_num, sls_prd_key FROM crm_sales_details),
n AS (SELECT sls_prd_key, count(*) AS orders FROM b GROUP BY ALL),
p AS (SELECT x.sls_prd_key AS product_a, y.sls_prd_key AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.sls_ord_num = y.sls_ord_num AND x.sls_prd_key < y.sls_prd_key
      GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, c.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT sls_ord_num) FROM b) / (a.orders * c.orders) AS lift
FROM p JOIN n a ON a.sls_prd_key = product_a JOIN n c ON c.sls_prd_key = product_b
