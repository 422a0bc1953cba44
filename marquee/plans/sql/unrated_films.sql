SELECT movieId, movie_title FROM films
WHERE movieId NOT IN (SELECT movieId FROM film_ratings)
