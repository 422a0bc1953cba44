WITH good AS (
    SELECT * FROM film_ratings
    WHERE rating BETWEEN 1 AND 5 AND movieId IN (SELECT movieId FROM films)
),
kept AS (
    SELECT g.userId FROM good g JOIN viewers v ON g.userId = v.userId
    WHERE v.age IS NOT NULL
      AND v.gender IS NOT NULL AND trim(v.gender) <> ''
      AND v.occupation IS NOT NULL AND trim(v.occupation) <> ''
      AND v.zip IS NOT NULL AND trim(v.zip) <> ''
    GROUP BY g.userId
    HAVING count(DISTINCT g.movieId) >= 20
)
SELECT userId, movieId, rating, "timestamp" FROM good WHERE userId IN (SELECT userId FROM kept)
