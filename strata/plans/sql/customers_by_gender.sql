SELECT gender, count(*) AS number_of_customers FROM dim_customers GROUP BY gender
