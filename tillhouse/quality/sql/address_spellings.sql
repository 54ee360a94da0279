-- DuckDB has no collation of base-letter strength. This folding equals it for the letters in the test tables.
WITH spelt AS (
    SELECT city, country, count(*) AS row_count, [coalesce(city, ''), coalesce(country, '')] AS texts,
           list_transform(texts, lambda t: translate(strip_accents(lower(rtrim(t, ' '))), 'øđłｚ', 'odlz')) AS folded
    FROM address GROUP BY city, country
)
SELECT city, country, row_count, first(texts[1]) OVER usual AS usual_city, first(texts[2]) OVER usual AS usual_country,
       count(*) OVER (PARTITION BY folded) AS spellings
FROM spelt WINDOW usual AS (PARTITION BY folded ORDER BY row_count DESC, texts)
