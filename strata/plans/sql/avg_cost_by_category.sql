SELECT category,
       CAST(sign(sum(cost)) * ((2 * abs(sum(cost)) * 100 + count(*)) // (2 * count(*))) / 100 AS DECIMAL(38,2)) AS average_cost
FROM dim_products GROUP BY category
