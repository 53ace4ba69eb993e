WITH raw AS (
    SELECT coalesce(sls_sales, 0) AS sent, sls_sales,
           CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                     OR (sls_price IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price))
                THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS clean,
           row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
                                           sls_due_dt, sls_sales, sls_quantity, sls_price) AS copy
    FROM crm_sales_details)
SELECT 'source' AS step, count(*) AS line_count, coalesce(sum(sent), 0)::BIGINT AS amount FROM raw
UNION ALL SELECT 'amount_missing', count(*), coalesce(sum(coalesce(clean, 0) - sent), 0)::BIGINT
FROM raw WHERE sls_sales IS NULL
UNION ALL SELECT 'amount_not_positive', count(*), coalesce(sum(coalesce(clean, 0) - sent), 0)::BIGINT
FROM raw WHERE sls_sales <= 0
UNION ALL SELECT 'amount_mismatch', count(*), coalesce(sum(coalesce(clean, 0) - sent), 0)::BIGINT
FROM raw WHERE sls_sales > 0 AND clean IS DISTINCT FROM sls_sales
UNION ALL SELECT 'fanout', (SELECT count(*) FROM fact_sales) - count(*),
       (SELECT coalesce(sum(sales_amount), 0) FROM fact_sales)::BIGINT - coalesce(sum(clean), 0)::BIGINT FROM raw
UNION ALL SELECT 'fact', count(*), coalesce(sum(sales_amount), 0)::BIGINT FROM fact_sales
UNION ALL SELECT 'undated', count(*), -coalesce(sum(sales_amount), 0)::BIGINT FROM fact_sales WHERE order_date IS NULL
UNION ALL SELECT 'reports', count(*), coalesce(sum(sales_amount), 0)::BIGINT FROM fact_sales WHERE order_date IS NOT NULL
UNION ALL SELECT 'repeated', count(*), coalesce(sum(sent), 0)::BIGINT FROM raw WHERE copy > 1
