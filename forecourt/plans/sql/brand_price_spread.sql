-- needs: staged_prices, latest_snapshot_per_site_day
SELECT extraction_date, retailer_brand,
       min(price_e10) AS min_price_e10_pence, max(price_e10) AS max_price_e10_pence,
       CAST(median(CAST(price_e10 AS DOUBLE)) AS DECIMAL(16,8)) AS median_price_e10_pence,
       min(price_b7) AS min_price_b7_pence, max(price_b7) AS max_price_b7_pence,
       CAST(median(CAST(price_b7 AS DOUBLE)) AS DECIMAL(16,8)) AS median_price_b7_pence,
       CAST(count(*) AS BIGINT) AS sites
FROM latest_snapshot_per_site_day
GROUP BY extraction_date, retailer_brand
