SELECT brand, CAST(strptime(extracted_date, '%Y_%m_%d') AS DATE) AS extraction_date, processed_at,
       CAST(CAST(processed_at AS DATE) - CAST(strptime(extracted_date, '%Y_%m_%d') AS DATE) AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS row_count
FROM raw_fuel_prices
GROUP BY brand, extracted_date, processed_at
HAVING CAST(processed_at AS DATE) > CAST(strptime(extracted_date, '%Y_%m_%d') AS DATE)
