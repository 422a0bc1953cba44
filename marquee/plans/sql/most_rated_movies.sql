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
c AS (SELECT movieId, count(*) AS ratings FROM triples GROUP BY movieId)
SELECT CAST(row_number() OVER (ORDER BY c.ratings DESC, c.movieId) AS INTEGER) AS rank,
       c.movieId, f.movie_title, c.ratings
FROM c JOIN films f ON c.movieId = f.movieId
ORDER BY c.ratings DESC, c.movieId
LIMIT 10
