SELECT movieId, release_date FROM films
WHERE release_date IS NOT NULL AND (CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(release_date, '%d-%b-%Y') AS DATE) END) IS NULL
