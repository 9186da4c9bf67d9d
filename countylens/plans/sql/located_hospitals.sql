-- Hospitals whose coordinates are usable: both known, neither rounding (half to even) to 0.
SELECT objectid, hospital_n, hospital_t, longitude, latitude
FROM hospital_beds
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
  AND round_even(longitude, 0) <> 0 AND round_even(latitude, 0) <> 0
