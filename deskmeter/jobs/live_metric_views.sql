-- uses: reading_before_sync, reading_after_sync
SELECT * FROM reading_before_sync UNION ALL SELECT * FROM reading_after_sync
