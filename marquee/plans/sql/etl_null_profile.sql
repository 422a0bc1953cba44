WITH records AS (
    SELECT f.movieId, f.movie_title, f.release_date, f.imdb_url, f.unknown, f.action, f.adventure, f.animation, f.childrens, f.comedy, f.crime, f.documentary, f.drama, f.fantasy, f.film_noir, f.horror, f.musical, f.mystery, f.romance, f.sci_fi, f.thriller, f.war, f.western,
           r.userId, r.rating, r."timestamp", v.age, v.gender
    FROM film_ratings r
    JOIN viewers v ON r.userId = v.userId
    JOIN films f ON r.movieId = f.movieId
)
SELECT 'movieId' AS "column", CAST(count(*) FILTER (WHERE "movieId" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'movie_title' AS "column", CAST(count(*) FILTER (WHERE "movie_title" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'release_date' AS "column", CAST(count(*) FILTER (WHERE "release_date" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'imdb_url' AS "column", CAST(count(*) FILTER (WHERE "imdb_url" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'unknown' AS "column", CAST(count(*) FILTER (WHERE "unknown" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'action' AS "column", CAST(count(*) FILTER (WHERE "action" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'adventure' AS "column", CAST(count(*) FILTER (WHERE "adventure" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'animation' AS "column", CAST(count(*) FILTER (WHERE "animation" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'childrens' AS "column", CAST(count(*) FILTER (WHERE "childrens" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'comedy' AS "column", CAST(count(*) FILTER (WHERE "comedy" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'crime' AS "column", CAST(count(*) FILTER (WHERE "crime" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'documentary' AS "column", CAST(count(*) FILTER (WHERE "documentary" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'drama' AS "column", CAST(count(*) FILTER (WHERE "drama" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'fantasy' AS "column", CAST(count(*) FILTER (WHERE "fantasy" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'film_noir' AS "column", CAST(count(*) FILTER (WHERE "film_noir" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'horror' AS "column", CAST(count(*) FILTER (WHERE "horror" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'musical' AS "column", CAST(count(*) FILTER (WHERE "musical" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'mystery' AS "column", CAST(count(*) FILTER (WHERE "mystery" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'romance' AS "column", CAST(count(*) FILTER (WHERE "romance" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'sci_fi' AS "column", CAST(count(*) FILTER (WHERE "sci_fi" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'thriller' AS "column", CAST(count(*) FILTER (WHERE "thriller" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'war' AS "column", CAST(count(*) FILTER (WHERE "war" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'western' AS "column", CAST(count(*) FILTER (WHERE "western" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'userId' AS "column", CAST(count(*) FILTER (WHERE "userId" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'rating' AS "column", CAST(count(*) FILTER (WHERE "rating" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'timestamp' AS "column", CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'age' AS "column", CAST(count(*) FILTER (WHERE "age" IS NULL) AS BIGINT) AS nulls FROM records
UNION ALL
SELECT 'gender' AS "column", CAST(count(*) FILTER (WHERE "gender" IS NULL) AS BIGINT) AS nulls FROM records
