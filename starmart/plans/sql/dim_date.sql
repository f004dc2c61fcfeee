SELECT DISTINCT date_published AS date_id,
       CAST(day(date_published) AS BIGINT) AS day,
       CAST(month(date_published) AS BIGINT) AS month,
       CAST(year(date_published) AS BIGINT) AS year
FROM films
WHERE date_published IS NOT NULL
