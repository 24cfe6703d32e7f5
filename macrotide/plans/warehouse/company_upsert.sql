-- uses: newest_records, company_sector_update
SELECT * EXCLUDE (matched), 'kept' AS change FROM company_sector_update ANTI JOIN newest_records USING (permalink)
UNION ALL
SELECT *, 'replaced' FROM newest_records SEMI JOIN companies USING (permalink)
UNION ALL
SELECT *, 'inserted' FROM newest_records ANTI JOIN companies USING (permalink)
