-- needs: staged_prices, latest_snapshot_per_site_day, price_change_flags, price_history
SELECT * FROM price_history WHERE valid_to IS NULL
