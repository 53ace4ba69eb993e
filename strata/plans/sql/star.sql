-- Silver tables and the star schema derived from the six raw extracts,
-- as common table expressions. Load parameters: as_of 2025-01-01,
-- load time 2025-01-01 00:00:00.
silver_customers AS (
    SELECT cst_id, cst_key,
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
                ELSE 'Not Defined' END AS cst_marital_status,
           CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
                ELSE 'Not Defined' END AS cst_gndr,
           cst_create_date,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY cst_id
                   ORDER BY cst_create_date DESC NULLS FIRST, cst_key ASC NULLS FIRST,
                            cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                            cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL)
    WHERE rn = 1
),
silver_products AS (
    SELECT prd_id,
           replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
           substr(prd_key, 7) AS prd_key,
           prd_nm,
           coalesce(prd_cost, 0) AS prd_cost,
           CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
                WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'Not Defined' END AS prd_line,
           prd_start_dt,
           CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key
                ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC) - 1 AS DATE) AS prd_end_dt,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM crm_prd_info
),
silver_sales AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
           CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_ship_dt,
           CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_due_dt,
           CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                          OR (sls_price IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price))
                     THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
           sls_quantity,
           CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                     THEN sign(sls_sales) * sign(sls_quantity)
                          * (abs(sls_sales) // nullif(abs(sls_quantity), 0))
                     ELSE sls_price END AS INTEGER) AS sls_price,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM crm_sales_details
),
silver_demographics AS (
    SELECT CASE WHEN cid LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
           CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
           CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
                WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
                ELSE 'Not Defined' END AS gen,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_cust_az12
),
silver_locations AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
                WHEN upper(trim(cntry, ' ')) IN ('AUS', 'AUSTRALIA') THEN 'Australia'
                WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
                WHEN upper(trim(cntry, ' ')) IN ('CA', 'CANADA') THEN 'Canada'
                WHEN upper(trim(cntry, ' ')) IN ('FR', 'FRANCE') THEN 'France'
                WHEN upper(trim(cntry, ' ')) IN ('UK', 'UNITED KINGDOM') THEN 'United Kingdom'
                ELSE 'Not Defined' END AS cntry,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_loc_a101
),
silver_categories AS (
    SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_px_cat_g1v2
),
dim_customers AS (
    SELECT row_number() OVER (ORDER BY customer_id, birthdate NULLS LAST, gender NULLS LAST,
                                       country NULLS LAST) AS customer_key, *
    FROM (
        SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
               c.cst_firstname AS first_name, c.cst_lastname AS last_name,
               coalesce(CASE WHEN c.cst_gndr <> 'Not Defined' THEN c.cst_gndr END, d.gen,
                        'Not Defined') AS gender,
               d.bdate AS birthdate, c.cst_marital_status AS marital_status,
               l.cntry AS country, c.cst_create_date AS create_date
        FROM silver_customers c
        LEFT JOIN silver_demographics d ON d.cid = c.cst_key
        LEFT JOIN silver_locations l ON l.cid = c.cst_key)
),
dim_products AS (
    SELECT row_number() OVER (ORDER BY p.prd_start_dt ASC NULLS LAST, p.prd_key, p.prd_id)
               AS product_key,
           p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory,
           k.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
           p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories k ON k.id = p.cat_id
    WHERE p.prd_end_dt IS NULL
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_number, c.customer_key, p.product_key,
           s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
           s.sls_price AS price, s.sls_quantity AS quantity, s.sls_sales AS sales_amount
    FROM silver_sales s
    LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
    LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
