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
)
SELECT movieId,
       count(*) FILTER (WHERE rating = 1) AS r1, count(*) FILTER (WHERE rating = 2) AS r2,
       count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
       count(*) FILTER (WHERE rating = 5) AS r5
FROM triples GROUP BY movieId
