WITH asked AS (
    SELECT regexp_replace(title, '^[ \t]+|[ \t]+$', '', 'g') AS title, count(*) AS requests
    FROM title_requests WHERE title IS NOT NULL GROUP BY 1
),
failed AS (
    SELECT title, requests, regexp_replace(lower(title), '[ \t]+', ' ', 'g') AS plain
    FROM asked WHERE title <> '' AND title NOT IN (SELECT movie_title FROM films WHERE movie_title IS NOT NULL)
),
named AS (
    SELECT movieId, movie_title, regexp_replace(lower(regexp_replace(movie_title, '^[ \t]+|[ \t]+$', '', 'g')), '[ \t]+', ' ', 'g') AS plain
    FROM films WHERE movie_title IS NOT NULL
),
-- levenshtein() counts bytes here, so each letter outside ASCII becomes one byte first.
letters AS (
    SELECT DISTINCT unnest(string_split(plain, '')) AS letter FROM (SELECT plain FROM failed UNION ALL SELECT plain FROM named)
),
codes AS (
    SELECT string_agg(letter, '' ORDER BY letter) AS letters, string_agg(chr((1 + n)::INTEGER), '' ORDER BY letter) AS bytes
    FROM (SELECT letter, row_number() OVER (ORDER BY letter) AS n FROM letters WHERE letter <> '')
),
near AS (
    SELECT f.title, f.requests, n.movieId, n.movie_title,
           levenshtein(translate(f.plain, letters, bytes), translate(n.plain, letters, bytes)) AS distance
    FROM failed f, named n, codes WHERE abs(length(f.plain) - length(n.plain)) <= 3
)
SELECT title, CAST(rank AS INTEGER) AS rank, requests, movieId, movie_title, CAST(distance AS INTEGER) AS distance
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY distance, movieId) AS rank FROM near WHERE distance <= 3)
WHERE rank <= 3
