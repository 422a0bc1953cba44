WITH firsts AS (
    SELECT * FROM (
        SELECT f.*, row_number() OVER (PARTITION BY movie_title ORDER BY movieId) AS rn FROM films f
    ) WHERE rn = 1
)
SELECT q.request_id, f.movieId, f.movie_title,
       list_filter([CASE WHEN f.action = 1 THEN 'Action' END, CASE WHEN f.adventure = 1 THEN 'Adventure' END, CASE WHEN f.animation = 1 THEN 'Animation' END, CASE WHEN f.childrens = 1 THEN 'Children''s' END, CASE WHEN f.comedy = 1 THEN 'Comedy' END, CASE WHEN f.crime = 1 THEN 'Crime' END, CASE WHEN f.documentary = 1 THEN 'Documentary' END, CASE WHEN f.drama = 1 THEN 'Drama' END, CASE WHEN f.fantasy = 1 THEN 'Fantasy' END, CASE WHEN f.film_noir = 1 THEN 'Film-Noir' END, CASE WHEN f.horror = 1 THEN 'Horror' END, CASE WHEN f.musical = 1 THEN 'Musical' END, CASE WHEN f.mystery = 1 THEN 'Mystery' END, CASE WHEN f.romance = 1 THEN 'Romance' END, CASE WHEN f.sci_fi = 1 THEN 'Sci-Fi' END, CASE WHEN f.thriller = 1 THEN 'Thriller' END, CASE WHEN f.war = 1 THEN 'War' END, CASE WHEN f.western = 1 THEN 'Western' END, CASE WHEN f.unknown = 1 THEN 'unknown' END], lambda x: x IS NOT NULL) AS genre,
       strftime(CASE WHEN regexp_full_match(f.release_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(f.release_date, '%d-%b-%Y') AS DATE) END, '%d-%m-%Y') AS release_date
FROM title_requests q JOIN firsts f ON f.movie_title = trim(q.title)
WHERE trim(q.title) <> ''
