WITH l AS (
    SELECT sls_prd_key, year(sls_order_dt) AS order_year, coalesce(sls_sales, 0) AS sales, sls_quantity AS quantity,
           (SELECT max_by(prd_cost, (prd_start_dt, prd_id)) FROM silver_products
            WHERE prd_key = sls_prd_key AND prd_start_dt <= sls_order_dt) AS cost
    FROM silver_sales WHERE sls_order_dt IS NOT NULL),
y AS (
    SELECT sls_prd_key, order_year,
           CAST(coalesce(sum(sales) FILTER (cost IS NOT NULL), 0) AS BIGINT) AS total_sales,
           CAST(coalesce(sum(quantity * cost), 0) AS BIGINT) AS total_cost,
           CAST(coalesce(sum(sales) FILTER (cost IS NULL), 0) AS BIGINT) AS uncosted_sales
    FROM l GROUP BY ALL)
SELECT sls_prd_key, order_year, total_sales, total_cost, total_sales - total_cost AS gross_profit,
       round((total_sales - total_cost) * 100.0 / nullif(total_sales, 0), 2) AS margin_percent, uncosted_sales
FROM y
