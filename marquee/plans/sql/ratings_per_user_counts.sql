SELECT userId, count(*) AS ratings, count(DISTINCT movieId) AS distinct_movies,
       avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating
FROM film_ratings GROUP BY userId
