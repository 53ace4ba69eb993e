WITH lines AS (
    SELECT category, year(order_date) AS y, month(order_date) AS m, sales_amount
    FROM fact_sales LEFT JOIN dim_products USING (product_key)
    WHERE order_date < DATE '2025-01-01'),
target AS (
    SELECT * FROM (SELECT DISTINCT category FROM lines), (VALUES (2024), (2025)) AS years(fy),
                  (SELECT unnest(range(1, 13)) AS fm))
SELECT category, fy::INT AS forecast_year, fm::INT AS forecast_month,
       greatest(0.0, coalesce(
           (SELECT count(*) FROM lines l WHERE l.category IS NOT DISTINCT FROM t.category AND y = fy - 1)
           * coalesce((SELECT count(*) FILTER (y = fy - 1) / nullif(count(*) FILTER (y = fy - 2), 0) FROM lines), 1)
           * (SELECT count(*) FILTER (m = fm) / nullif(count(*), 0) FROM lines WHERE y < fy)
           * (SELECT sum(sales_amount) / count(*) FROM lines l
              WHERE l.category IS NOT DISTINCT FROM t.category AND y < fy), 0.0))::DOUBLE AS forecast_sales,
       CASE WHEN fy = 2024 THEN coalesce(
           (SELECT sum(sales_amount) FROM lines l
            WHERE l.category IS NOT DISTINCT FROM t.category AND y = fy AND m = fm), 0)::BIGINT END AS actual_sales
FROM target t
