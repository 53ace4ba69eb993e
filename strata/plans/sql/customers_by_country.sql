SELECT country, count(*) AS number_of_customers FROM dim_customers GROUP BY country
