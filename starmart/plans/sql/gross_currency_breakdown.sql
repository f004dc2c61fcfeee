WITH m AS (SELECT DISTINCT * FROM films),
p AS (SELECT *, replace(replace(worldwide_gross_income, '$ ', ''), ' ', '') AS digits FROM m),
v AS (
  SELECT *, CASE WHEN worldwide_gross_income LIKE '$%' AND worldwide_gross_income NOT LIKE '%NULL%'
                  AND regexp_full_match(digits, '[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(digits AS DECIMAL(38,10)), 0) AS BIGINT) END AS revenue
  FROM p),
u AS (
  SELECT *, CASE WHEN worldwide_gross_income IS NULL OR worldwide_gross_income = '' OR worldwide_gross_income LIKE '%NULL%' THEN 'missing'
                 WHEN worldwide_gross_income NOT LIKE '$%' THEN 'other_currency'
                 WHEN revenue IS NOT NULL THEN 'usd' ELSE 'unparsable' END AS status
  FROM v)

SELECT currency, COUNT(*) AS films, COUNT(*) FILTER (WHERE status = 'usd') AS parsed_usd
FROM (
  SELECT status,
         CASE WHEN worldwide_gross_income IS NULL OR worldwide_gross_income = '' OR worldwide_gross_income = 'NULL' THEN NULL
              WHEN regexp_matches(worldwide_gross_income, '^\$[0-9]') THEN '$'
              WHEN regexp_full_match(split_part(worldwide_gross_income, ' ', 1), '[\p{L}$]+') THEN split_part(worldwide_gross_income, ' ', 1)
              ELSE 'other' END AS currency
  FROM u)
GROUP BY currency
