-- needs: staged_prices, latest_snapshot_per_site_day, price_change_flags, price_history, station_dimension
SELECT c.site_id, s.retailer_brand, s.station_name, s.address, s.postcode, s.latitude, s.longitude,
       c.price_e10_pence, c.price_b7_pence, c.price_e5_pence, c.price_sdv_pence, c.valid_from
FROM price_history c
JOIN station_dimension s ON c.site_id = s.site_id
WHERE c.valid_to IS NULL
