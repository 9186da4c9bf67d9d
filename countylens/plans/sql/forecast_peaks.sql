-- Peak need and latest peak date per state and measure, newest forecast release.
WITH f AS (
  SELECT *,
    CAST(try_strptime(regexp_extract(release_path, '(\d+_\d+_\d+)', 1), '%Y_%m_%d') AS DATE) AS release_date,
    CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
  FROM forecast_runs
), newest AS (
  SELECT * FROM f
  WHERE release_date = (SELECT max(release_date) FROM f) AND day IS NOT NULL
), pk AS (
  SELECT location_name,
    max(ICUbed_mean) AS icu_bed_max_needed,
    max(allbed_mean) AS allbed_max_needed,
    max(InvVen_mean) AS inv_ven_max_needed,
    max(newICU_mean) AS new_icu_max_needed,
    max(admis_mean) AS admis_max_needed,
    max(icuover_mean) AS icuover_max_needed
  FROM newest GROUP BY location_name
), d AS (
  SELECT n.location_name,
    max(n.day) FILTER (WHERE n.ICUbed_mean = pk.icu_bed_max_needed) AS icu_bed_max_date,
    max(n.day) FILTER (WHERE n.allbed_mean = pk.allbed_max_needed) AS allbed_max_date,
    max(n.day) FILTER (WHERE n.InvVen_mean = pk.inv_ven_max_needed) AS inv_ven_max_date,
    max(n.day) FILTER (WHERE n.newICU_mean = pk.new_icu_max_needed) AS new_icu_max_date,
    max(n.day) FILTER (WHERE n.admis_mean = pk.admis_max_needed) AS admis_max_date,
    max(n.day) FILTER (WHERE n.icuover_mean = pk.icuover_max_needed) AS icuover_max_date
  FROM newest AS n JOIN pk USING (location_name)
  GROUP BY n.location_name
)
SELECT s.geoid_st, s.name, d.icu_bed_max_date, d.allbed_max_date, d.inv_ven_max_date, d.new_icu_max_date, d.admis_max_date, d.icuover_max_date, pk.icu_bed_max_needed, pk.allbed_max_needed, pk.inv_ven_max_needed, pk.new_icu_max_needed, pk.admis_max_needed, pk.icuover_max_needed,
       (SELECT max(release_date) FROM f) AS last_update
FROM pk JOIN d USING (location_name)
JOIN state_areas AS s ON s.name = pk.location_name
WHERE pk.icuover_max_needed IS NOT NULL
