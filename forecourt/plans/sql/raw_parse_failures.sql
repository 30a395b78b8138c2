WITH checked AS (
    SELECT *, list_filter([
        CASE WHEN latitude IS NOT NULL AND NOT regexp_full_match(latitude, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN 'latitude' END,
        CASE WHEN longitude IS NOT NULL AND NOT regexp_full_match(longitude, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN 'longitude' END,
        CASE WHEN price_b7 IS NOT NULL AND price_b7 <> '0' AND NOT regexp_full_match(price_b7, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN 'price_b7' END,
        CASE WHEN price_e10 IS NOT NULL AND price_e10 <> '0' AND NOT regexp_full_match(price_e10, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN 'price_e10' END,
        CASE WHEN price_e5 IS NOT NULL AND price_e5 <> '0' AND NOT regexp_full_match(price_e5, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN 'price_e5' END,
        CASE WHEN price_sdv IS NOT NULL AND price_sdv <> '0' AND NOT regexp_full_match(price_sdv, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN 'price_sdv' END
    ], lambda x: x IS NOT NULL) AS failed_columns
    FROM raw_fuel_prices
)
SELECT * FROM checked WHERE len(failed_columns) > 0
