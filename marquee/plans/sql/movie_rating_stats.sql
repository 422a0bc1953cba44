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
SELECT f.movieId, f.movie_title, count(t.rating) AS ratings, avg(t.rating) AS mean_rating
FROM films f LEFT JOIN triples t ON f.movieId = t.movieId
GROUP BY f.movieId, f.movie_title
