-- needs: staged_prices, latest_snapshot_per_site_day, price_change_flags, price_history_null_safe
SELECT * FROM price_history_null_safe WHERE valid_to IS NULL
