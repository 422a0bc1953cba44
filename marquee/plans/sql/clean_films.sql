SELECT movieId, movie_title, CASE WHEN regexp_full_match(release_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(release_date, '%d-%b-%Y') AS DATE) END AS release_date,
       list_filter([CASE WHEN action = 1 THEN 'Action' END, CASE WHEN adventure = 1 THEN 'Adventure' END, CASE WHEN animation = 1 THEN 'Animation' END, CASE WHEN childrens = 1 THEN 'Children''s' END, CASE WHEN comedy = 1 THEN 'Comedy' END, CASE WHEN crime = 1 THEN 'Crime' END, CASE WHEN documentary = 1 THEN 'Documentary' END, CASE WHEN drama = 1 THEN 'Drama' END, CASE WHEN fantasy = 1 THEN 'Fantasy' END, CASE WHEN film_noir = 1 THEN 'Film-Noir' END, CASE WHEN horror = 1 THEN 'Horror' END, CASE WHEN musical = 1 THEN 'Musical' END, CASE WHEN mystery = 1 THEN 'Mystery' END, CASE WHEN romance = 1 THEN 'Romance' END, CASE WHEN sci_fi = 1 THEN 'Sci-Fi' END, CASE WHEN thriller = 1 THEN 'Thriller' END, CASE WHEN war = 1 THEN 'War' END, CASE WHEN western = 1 THEN 'Western' END, CASE WHEN unknown = 1 THEN 'unknown' END], lambda x: x IS NOT NULL) AS genre,
       imdb_url
FROM films
