-- Each continent's countries in the last edition that names it.
WITH lines AS (
    SELECT *, min(edition) OVER continents AS first_edition, max(edition) OVER continents AS last_edition
    FROM continent_countries
    WHERE continent IS NOT NULL AND country IS NOT NULL
    WINDOW continents AS (PARTITION BY continent)
)
SELECT continent, (row_number() OVER (PARTITION BY continent ORDER BY row_no))::INTEGER AS member_pos,
    (dense_rank() OVER (ORDER BY first_edition, continent))::INTEGER AS continent_pos, country
FROM lines
WHERE edition = last_edition
