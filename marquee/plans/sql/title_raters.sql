SELECT DISTINCT trim(q.title) AS title, r.userId
FROM title_requests q
JOIN films f ON f.movie_title = trim(q.title)
JOIN film_ratings r ON r.movieId = f.movieId
WHERE trim(q.title) <> ''
