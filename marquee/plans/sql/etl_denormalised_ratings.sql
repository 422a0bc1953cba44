WITH records AS (
    SELECT f.movieId, f.movie_title, f.release_date, f.imdb_url, f.unknown, f.action, f.adventure, f.animation, f.childrens, f.comedy, f.crime, f.documentary, f.drama, f.fantasy, f.film_noir, f.horror, f.musical, f.mystery, f.romance, f.sci_fi, f.thriller, f.war, f.western,
           r.userId, r.rating, r."timestamp", v.age, v.gender
    FROM film_ratings r
    JOIN viewers v ON r.userId = v.userId
    JOIN films f ON r.movieId = f.movieId
)
SELECT movieId, movie_title, release_date, imdb_url, unknown, action, adventure, animation, childrens, comedy, crime, documentary, drama, fantasy, film_noir, horror, musical, mystery, romance, sci_fi, thriller, war, western, userId, rating, "timestamp", age, gender FROM records
