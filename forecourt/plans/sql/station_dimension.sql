-- needs: staged_prices
SELECT site_id, retailer_brand, station_name, address, postcode, latitude, longitude, loaded_at_utc AS last_updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY site_id
        ORDER BY loaded_at_utc DESC, retailer_brand ASC NULLS LAST, station_name ASC NULLS LAST,
                 address ASC NULLS LAST, postcode ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
    FROM staged_prices
) ranked
WHERE rn = 1
