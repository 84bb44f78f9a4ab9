-- uses: dashboard_reading
-- synced before: 2024-02-01
-- as of: 2024-02-01
SELECT 'before' AS reading, * FROM dashboard_reading
