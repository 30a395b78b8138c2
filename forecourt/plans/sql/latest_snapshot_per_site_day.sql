-- needs: staged_prices
SELECT site_id, retailer_brand, station_name, address, postcode, latitude, longitude,
       price_e10, price_b7, price_e5, price_sdv, extraction_date, loaded_at_utc
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY site_id, extraction_date
        ORDER BY loaded_at_utc DESC,
                 price_e10 ASC NULLS LAST, price_b7 ASC NULLS LAST, price_e5 ASC NULLS LAST, price_sdv ASC NULLS LAST,
                 retailer_brand ASC NULLS LAST, station_name ASC NULLS LAST, address ASC NULLS LAST,
                 postcode ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
    FROM staged_prices
) ranked
WHERE rn = 1
