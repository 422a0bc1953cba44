WITH triples AS (
    SELECT userId, movieId, rating FROM (
        SELECT userId, movieId, rating,
               row_number() OVER (PARTITION BY userId, movieId
                                  ORDER BY "timestamp" DESC NULLS LAST, rating DESC) AS rn
        FROM film_ratings
        WHERE rating BETWEEN 1 AND 5
          AND userId IN (SELECT userId FROM viewers)
          AND movieId IN (SELECT movieId FROM films)
    ) WHERE rn = 1
),
um AS (SELECT userId, avg(rating) AS m FROM triples GROUP BY userId),
im AS (SELECT movieId, avg(rating) AS m FROM triples GROUP BY movieId)
SELECT sqrt(avg(power(t.rating - (SELECT avg(rating) FROM triples), 2))) AS global_rmse,
       sqrt(avg(power(t.rating - um.m, 2))) AS user_rmse,
       sqrt(avg(power(t.rating - im.m, 2))) AS item_rmse
FROM triples t JOIN um USING (userId) JOIN im USING (movieId)
