-- uses: measured_slices
SELECT * REPLACE (coalesce(business_minutes, 0) AS business_minutes) FROM measured_slices
