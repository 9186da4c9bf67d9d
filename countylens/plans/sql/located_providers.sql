-- Health-worker rows whose coordinates are usable.
SELECT npi, taxonomy, lon, lat
FROM provider_points
WHERE lon IS NOT NULL AND lat IS NOT NULL
  AND round_even(lon, 0) <> 0 AND round_even(lat, 0) <> 0
