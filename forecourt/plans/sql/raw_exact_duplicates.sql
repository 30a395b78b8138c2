SELECT brand, site_id, station_name, address, postcode, latitude, longitude,
       price_b7, price_e10, price_e5, price_sdv, extracted_date, processed_at,
       CAST(count(*) AS BIGINT) AS copies
FROM raw_fuel_prices
GROUP BY ALL
HAVING count(*) > 1
