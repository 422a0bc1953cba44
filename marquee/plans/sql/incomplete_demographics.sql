SELECT userId, missing FROM (
    SELECT userId,
           list_filter([
               CASE WHEN age IS NULL THEN 'age' END,
               CASE WHEN gender IS NULL OR trim(gender) = '' THEN 'gender' END,
               CASE WHEN occupation IS NULL OR trim(occupation) = '' THEN 'occupation' END,
               CASE WHEN zip IS NULL OR trim(zip) = '' THEN 'zip' END
           ], lambda x: x IS NOT NULL) AS missing
    FROM viewers
) WHERE len(missing) > 0
