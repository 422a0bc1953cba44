SELECT userId, occupation FROM viewers
WHERE occupation IS NOT NULL
  AND occupation NOT IN (SELECT name FROM occupation_names)
