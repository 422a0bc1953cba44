SELECT CAST(date_trunc('month', CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(*) AS ratings, count(DISTINCT userId) AS users,
       avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating
FROM film_ratings WHERE "timestamp" > 0
GROUP BY 1
