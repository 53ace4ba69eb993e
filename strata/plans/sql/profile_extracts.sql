WITH cells AS (
    SELECT 'crm_cust_info' AS tbl, name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_cust_info) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_prd_info', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_prd_info) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_sales_details', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_sales_details) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_cust_az12', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_cust_az12) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_loc_a101', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_loc_a101) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_px_cat_g1v2', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_px_cat_g1v2) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))),
counted AS (
    SELECT tbl, name, value, count(*) AS n,
           CASE WHEN name IN ('cst_id', 'prd_id', 'prd_cost', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt',
                              'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price')
                THEN value::BIGINT END AS number,
           name IN ('cst_create_date', 'prd_start_dt', 'prd_end_dt', 'bdate') AS is_date
    FROM cells GROUP BY tbl, name, value),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tbl, name ORDER BY value IS NULL, number, value) AS low,
           row_number() OVER (PARTITION BY tbl, name ORDER BY value IS NULL, number DESC, value DESC) AS high,
           row_number() OVER (PARTITION BY tbl, name ORDER BY value IS NULL, n DESC, number, value) AS top
    FROM counted)
SELECT tbl AS "table", name AS column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       max(value) FILTER (low = 1) AS min_value,
       max(value) FILTER (high = 1) AS max_value,
       max(value) FILTER (top = 1) AS top_value,
       coalesce(max(n) FILTER (top = 1 AND value IS NOT NULL), 0)::BIGINT AS top_count,
       max(length(value)) FILTER (number IS NULL AND NOT is_date)::INT AS max_length
FROM ranked GROUP BY tbl, name
