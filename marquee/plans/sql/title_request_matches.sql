SELECT q.request_id, trim(q.title) AS title,
       (SELECT count(*) FROM films f WHERE f.movie_title = trim(q.title) AND trim(q.title) <> '') AS matches,
       (SELECT count(*) FROM films f WHERE f.movie_title = trim(q.title) AND trim(q.title) <> '') > 0 AS found
FROM title_requests q
