SELECT category, count(*) AS number_of_products FROM dim_products GROUP BY category
