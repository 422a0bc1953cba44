WITH records AS (
    SELECT f.movieId, f.movie_title, f.release_date, f.imdb_url, f.unknown, f.action, f.adventure, f.animation, f.childrens, f.comedy, f.crime, f.documentary, f.drama, f.fantasy, f.film_noir, f.horror, f.musical, f.mystery, f.romance, f.sci_fi, f.thriller, f.war, f.western,
           r.userId, r.rating, r."timestamp", v.age, v.gender
    FROM film_ratings r
    JOIN viewers v ON r.userId = v.userId
    JOIN films f ON r.movieId = f.movieId
),
total AS (SELECT count(*) AS n FROM records),
hits AS (
    SELECT q.request_id, q.route, q.arg,
           CASE
             WHEN q.arg IS NULL THEN 0
             WHEN q.route = 'user' THEN (SELECT count(*) FROM records r WHERE r.userId = q.arg)
             WHEN q.route = 'movie' THEN (SELECT count(*) FROM records r WHERE r.movieId = q.arg)
             WHEN q.route = 'page' AND q.arg >= 0 THEN greatest(0, least(10, (SELECT n FROM total) - 10 * q.arg))
             ELSE 0
           END AS hits
    FROM lookup_requests q
)
SELECT request_id, route, arg, CAST(hits AS BIGINT) AS hits, hits > 0 AS found FROM hits
