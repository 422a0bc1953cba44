SELECT userId, movieId, count(*) AS "rows",
       count(DISTINCT (rating, "timestamp")) AS versions,
       count(DISTINCT rating) AS distinct_ratings
FROM film_ratings
GROUP BY userId, movieId
HAVING count(*) >= 2
