SELECT userId, movieId, rating, "timestamp",
       CASE
         WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
         WHEN "timestamp" IS NULL OR "timestamp" <= 0 THEN 'bad_timestamp'
         WHEN userId NOT IN (SELECT userId FROM viewers) THEN 'unknown_user'
         WHEN movieId NOT IN (SELECT movieId FROM films) THEN 'unknown_movie'
       END AS reason
FROM film_ratings
WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
   OR "timestamp" IS NULL OR "timestamp" <= 0
   OR userId NOT IN (SELECT userId FROM viewers)
   OR movieId NOT IN (SELECT movieId FROM films)
