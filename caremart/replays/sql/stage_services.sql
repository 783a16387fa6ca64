-- uses: service_records
SELECT * EXCLUDE (extract_date, is_last)
FROM service_records
WHERE is_last
    AND extract_date = (SELECT max(extract_date) FROM csv_lines WHERE file_name = 'SERVICES.csv')
