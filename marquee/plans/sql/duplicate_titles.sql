SELECT trim(movie_title) AS movie_title, count(*) AS movies, min(movieId) AS first_movie_id
FROM films
WHERE movie_title IS NOT NULL AND trim(movie_title) <> ''
GROUP BY trim(movie_title)
HAVING count(*) >= 2
