SELECT brand, site_id, station_name, address, postcode, latitude, longitude, price_b7, price_e10, price_e5, price_sdv, extracted_date, processed_at
FROM raw_fuel_prices
WHERE strptime(extracted_date, '%Y_%m_%d') < (SELECT max(strptime(extracted_date, '%Y_%m_%d')) FROM raw_fuel_prices) - INTERVAL 30 DAY
