SELECT (SELECT count(*) FROM viewers) AS users,
       (SELECT count(*) FROM films) AS items,
       count(*) AS ratings,
       count(DISTINCT userId) AS raters,
       count(DISTINCT movieId) AS rated_items
FROM film_ratings
