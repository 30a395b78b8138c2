-- needs: staged_prices, latest_snapshot_per_site_day, price_change_flags, price_history
SELECT * FROM price_history
WHERE valid_from <= DATE '2025-12-15' AND (valid_to IS NULL OR valid_to >= DATE '2025-12-15')
