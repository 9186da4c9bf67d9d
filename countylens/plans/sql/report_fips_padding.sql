-- Short county codes that match a county only after left-padding with zeros.
SELECT r.FIPS AS fips, c.geoid, COUNT(*) AS row_count
FROM daily_reports AS r
JOIN county_areas AS c ON lpad(r.FIPS, 5, '0') = c.geoid
WHERE length(r.FIPS) < 5
  AND r.FIPS NOT IN (SELECT geoid FROM county_areas)
GROUP BY r.FIPS, c.geoid
