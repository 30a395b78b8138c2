-- needs: staged_prices, latest_snapshot_per_site_day, price_change_flags, price_history, station_dimension
SELECT s.site_id, s.retailer_brand,
       (SELECT max(extraction_date) FROM staged_prices p WHERE p.site_id = s.site_id) AS last_seen_day,
       s.last_updated_at
FROM station_dimension s
WHERE s.site_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM price_history h WHERE h.valid_to IS NULL AND h.site_id = s.site_id)
