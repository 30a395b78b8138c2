SELECT brand, extracted_date, processed_at,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT site_id) AS BIGINT) AS site_count,
       CAST(count(*) FILTER (WHERE site_id IS NULL) AS BIGINT) AS null_site_rows,
       CAST(row_number() OVER (PARTITION BY brand, extracted_date ORDER BY processed_at) AS INTEGER) AS load_number
FROM raw_fuel_prices
GROUP BY brand, extracted_date, processed_at
