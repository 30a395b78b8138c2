SELECT
    site_id,
    brand AS retailer_brand,
    station_name,
    address,
    postcode,
    TRY_CAST(NULLIF(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS latitude,
    TRY_CAST(NULLIF(regexp_extract(longitude, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS longitude,
    CASE WHEN price_e10 IS NULL OR price_e10 = '0' THEN NULL
         ELSE TRY_CAST(NULLIF(regexp_extract(price_e10, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DECIMAL(12,4)) END AS price_e10,
    CASE WHEN price_b7 IS NULL OR price_b7 = '0' THEN NULL
         ELSE TRY_CAST(NULLIF(regexp_extract(price_b7, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DECIMAL(12,4)) END AS price_b7,
    CASE WHEN price_e5 IS NULL OR price_e5 = '0' THEN NULL
         ELSE TRY_CAST(NULLIF(regexp_extract(price_e5, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DECIMAL(12,4)) END AS price_e5,
    CASE WHEN price_sdv IS NULL OR price_sdv = '0' THEN NULL
         ELSE TRY_CAST(NULLIF(regexp_extract(price_sdv, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DECIMAL(12,4)) END AS price_sdv,
    CAST(try_strptime(extracted_date, '%Y_%m_%d') AS DATE) AS extraction_date,
    CAST(processed_at AS TIMESTAMP) AS loaded_at_utc
FROM raw_fuel_prices
