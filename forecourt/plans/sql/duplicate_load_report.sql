SELECT brand, site_id, extracted_date,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT processed_at) AS BIGINT) AS load_count
FROM raw_fuel_prices
GROUP BY brand, site_id, extracted_date
HAVING count(*) > 1
