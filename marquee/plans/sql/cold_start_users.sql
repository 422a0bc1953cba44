WITH raw AS (
    SELECT "partition", "offset", "timestamp" AS arrival, decode(value) AS txt
    FROM rating_messages
),
obj AS (
    SELECT *, CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END END AS j
    FROM raw
),
typed AS (
    SELECT "partition", "offset", arrival, txt,
           CASE WHEN json_type(j, '$."Action"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Action"') AS INTEGER) END AS "Action",
           CASE WHEN json_type(j, '$."Adventure"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Adventure"') AS INTEGER) END AS "Adventure",
           CASE WHEN json_type(j, '$."Animation"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Animation"') AS INTEGER) END AS "Animation",
           CASE WHEN json_type(j, '$."Children''s"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Children''s"') AS INTEGER) END AS "Children's",
           CASE WHEN json_type(j, '$."Comedy"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Comedy"') AS INTEGER) END AS "Comedy",
           CASE WHEN json_type(j, '$."Crime"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Crime"') AS INTEGER) END AS "Crime",
           CASE WHEN json_type(j, '$."Documentary"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Documentary"') AS INTEGER) END AS "Documentary",
           CASE WHEN json_type(j, '$."Drama"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Drama"') AS INTEGER) END AS "Drama",
           CASE WHEN json_type(j, '$."Fantasy"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Fantasy"') AS INTEGER) END AS "Fantasy",
           CASE WHEN json_type(j, '$."Film-Noir"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Film-Noir"') AS INTEGER) END AS "Film-Noir",
           CASE WHEN json_type(j, '$."Horror"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Horror"') AS INTEGER) END AS "Horror",
           CASE WHEN json_type(j, '$."Musical"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Musical"') AS INTEGER) END AS "Musical",
           CASE WHEN json_type(j, '$."Mystery"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Mystery"') AS INTEGER) END AS "Mystery",
           CASE WHEN json_type(j, '$."Romance"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Romance"') AS INTEGER) END AS "Romance",
           CASE WHEN json_type(j, '$."Sci-Fi"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Sci-Fi"') AS INTEGER) END AS "Sci-Fi",
           CASE WHEN json_type(j, '$."Thriller"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Thriller"') AS INTEGER) END AS "Thriller",
           CASE WHEN json_type(j, '$."War"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."War"') AS INTEGER) END AS "War",
           CASE WHEN json_type(j, '$."Western"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."Western"') AS INTEGER) END AS "Western",
           CASE WHEN json_type(j, '$."unknown"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."unknown"') AS INTEGER) END AS "unknown",
           CASE WHEN json_type(j, '$."age"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."age"') AS INTEGER) END AS age,
           CASE WHEN json_type(j, '$."movieId"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."movieId"') AS INTEGER) END AS movieId,
           CASE WHEN json_type(j, '$."rating"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."rating"') AS INTEGER) END AS rating,
           CASE WHEN json_type(j, '$."userId"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."userId"') AS INTEGER) END AS userId,
           CASE WHEN json_type(j, '$."timestamp"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."timestamp"') AS BIGINT) END AS unix_ts,
           CASE WHEN json_type(j, '$."IMDb_URL"') = 'VARCHAR' THEN json_extract_string(j, '$."IMDb_URL"') WHEN json_type(j, '$."IMDb_URL"') <> 'NULL' THEN CAST(json_extract(j, '$."IMDb_URL"') AS VARCHAR) END AS IMDb_URL,
           CASE WHEN json_type(j, '$."gender"') = 'VARCHAR' THEN json_extract_string(j, '$."gender"') WHEN json_type(j, '$."gender"') <> 'NULL' THEN CAST(json_extract(j, '$."gender"') AS VARCHAR) END AS gender,
           CASE WHEN json_type(j, '$."movie_title"') = 'VARCHAR' THEN json_extract_string(j, '$."movie_title"') WHEN json_type(j, '$."movie_title"') <> 'NULL' THEN CAST(json_extract(j, '$."movie_title"') AS VARCHAR) END AS movie_title,
           CASE WHEN json_type(j, '$."release_date"') = 'VARCHAR' THEN json_extract_string(j, '$."release_date"') WHEN json_type(j, '$."release_date"') <> 'NULL' THEN CAST(json_extract(j, '$."release_date"') AS VARCHAR) END AS release_date
    FROM obj
),
parsed AS (
    SELECT *,
           (CASE WHEN "Action" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Adventure" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Animation" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Children's" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Comedy" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Crime" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Documentary" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Drama" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Fantasy" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Film-Noir" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Horror" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Musical" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Mystery" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Romance" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Sci-Fi" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Thriller" IS NULL THEN 1 ELSE 0 END + CASE WHEN "War" IS NULL THEN 1 ELSE 0 END + CASE WHEN "Western" IS NULL THEN 1 ELSE 0 END + CASE WHEN "unknown" IS NULL THEN 1 ELSE 0 END + CASE WHEN age IS NULL THEN 1 ELSE 0 END + CASE WHEN movieId IS NULL THEN 1 ELSE 0 END + CASE WHEN rating IS NULL THEN 1 ELSE 0 END + CASE WHEN userId IS NULL THEN 1 ELSE 0 END + CASE WHEN unix_ts IS NULL THEN 1 ELSE 0 END + CASE WHEN IMDb_URL IS NULL THEN 1 ELSE 0 END + CASE WHEN gender IS NULL THEN 1 ELSE 0 END + CASE WHEN movie_title IS NULL THEN 1 ELSE 0 END + CASE WHEN release_date IS NULL THEN 1 ELSE 0 END) AS missing,
           to_timestamp(unix_ts) AS event_time,
           CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(release_date, '%d-%b-%Y') AS DATE) END AS release_day,
           list_filter([CASE WHEN "Action" = 1 THEN 'Action' END, CASE WHEN "Adventure" = 1 THEN 'Adventure' END, CASE WHEN "Animation" = 1 THEN 'Animation' END, CASE WHEN "Children's" = 1 THEN 'Children''s' END, CASE WHEN "Comedy" = 1 THEN 'Comedy' END, CASE WHEN "Crime" = 1 THEN 'Crime' END, CASE WHEN "Documentary" = 1 THEN 'Documentary' END, CASE WHEN "Drama" = 1 THEN 'Drama' END, CASE WHEN "Fantasy" = 1 THEN 'Fantasy' END, CASE WHEN "Film-Noir" = 1 THEN 'Film-Noir' END, CASE WHEN "Horror" = 1 THEN 'Horror' END, CASE WHEN "Musical" = 1 THEN 'Musical' END, CASE WHEN "Mystery" = 1 THEN 'Mystery' END, CASE WHEN "Romance" = 1 THEN 'Romance' END, CASE WHEN "Sci-Fi" = 1 THEN 'Sci-Fi' END, CASE WHEN "Thriller" = 1 THEN 'Thriller' END, CASE WHEN "War" = 1 THEN 'War' END, CASE WHEN "Western" = 1 THEN 'Western' END, CASE WHEN "unknown" = 1 THEN 'unknown' END], lambda x: x IS NOT NULL) AS genre
    FROM typed
),
valid AS (
    SELECT * FROM parsed WHERE missing = 0
),
triples AS (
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
SELECT userId, count(*) AS messages FROM valid
WHERE userId NOT IN (SELECT userId FROM triples)
GROUP BY userId
