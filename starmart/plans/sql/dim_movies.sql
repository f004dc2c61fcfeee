SELECT DISTINCT id AS movie_id, title, year, date_published, duration, country,
       worldwide_gross_income, languages, production_company
FROM films
