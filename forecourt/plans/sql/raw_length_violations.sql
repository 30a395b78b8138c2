WITH checked AS (
    SELECT *, list_filter([
        CASE WHEN length(brand) > 50 THEN 'brand' END,
        CASE WHEN length(site_id) > 100 THEN 'site_id' END,
        CASE WHEN length(station_name) > 255 THEN 'station_name' END,
        CASE WHEN length(address) > 255 THEN 'address' END,
        CASE WHEN length(postcode) > 20 THEN 'postcode' END,
        CASE WHEN length(latitude) > 255 THEN 'latitude' END,
        CASE WHEN length(longitude) > 255 THEN 'longitude' END,
        CASE WHEN length(price_b7) > 255 THEN 'price_b7' END,
        CASE WHEN length(price_e10) > 255 THEN 'price_e10' END,
        CASE WHEN length(price_e5) > 255 THEN 'price_e5' END,
        CASE WHEN length(price_sdv) > 255 THEN 'price_sdv' END,
        CASE WHEN length(extracted_date) > 255 THEN 'extracted_date' END
    ], lambda x: x IS NOT NULL) AS over_limit
    FROM raw_fuel_prices
)
SELECT * FROM checked WHERE len(over_limit) > 0
