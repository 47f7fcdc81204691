-- The latest mart with each statement's closing year and the greatest such year.
-- uses: full_mart
SELECT *, year(date_cloture_exercice)::INT AS closing_year, max(closing_year) OVER () AS final_year
FROM full_mart
