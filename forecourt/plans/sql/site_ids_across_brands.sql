SELECT site_id,
       CAST(count(DISTINCT brand) AS BIGINT) AS brand_count,
       list_sort(list_distinct(list(brand))) AS brands,
       CAST(min(strptime(extracted_date, '%Y_%m_%d')) AS DATE) AS first_day,
       CAST(max(strptime(extracted_date, '%Y_%m_%d')) AS DATE) AS last_day,
       CAST(count(*) AS BIGINT) AS row_count
FROM raw_fuel_prices
WHERE site_id IS NOT NULL
GROUP BY site_id
HAVING count(DISTINCT brand) >= 2
