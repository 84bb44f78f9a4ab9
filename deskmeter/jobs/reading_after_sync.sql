-- uses: dashboard_reading
-- as of: 2024-03-01
SELECT 'after' AS reading, * FROM dashboard_reading
