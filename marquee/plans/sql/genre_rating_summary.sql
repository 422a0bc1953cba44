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
movie_genre AS (
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 0 WHERE f.unknown = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 1 WHERE f.action = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 2 WHERE f.adventure = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 3 WHERE f.animation = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 4 WHERE f.childrens = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 5 WHERE f.comedy = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 6 WHERE f.crime = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 7 WHERE f.documentary = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 8 WHERE f.drama = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 9 WHERE f.fantasy = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 10 WHERE f.film_noir = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 11 WHERE f.horror = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 12 WHERE f.musical = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 13 WHERE f.mystery = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 14 WHERE f.romance = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 15 WHERE f.sci_fi = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 16 WHERE f.thriller = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 17 WHERE f.war = 1
    UNION ALL
    SELECT f.movieId, g.name AS genre FROM films f JOIN genre_names g ON g.id = 18 WHERE f.western = 1
)
SELECT mg.genre, count(*) AS ratings, avg(t.rating) AS mean_rating
FROM triples t JOIN movie_genre mg ON t.movieId = mg.movieId
GROUP BY mg.genre
