-- uses: export_records
SELECT * EXCLUDE (exported_at) FROM export_records
