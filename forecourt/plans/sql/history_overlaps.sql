-- needs: staged_prices, latest_snapshot_per_site_day, price_change_flags, price_history
SELECT a.site_id, a.valid_from AS valid_from_a, a.valid_to AS valid_to_a, b.valid_from AS valid_from_b, b.valid_to AS valid_to_b
FROM price_history a
JOIN price_history b
  ON a.site_id IS NOT DISTINCT FROM b.site_id
 AND a.valid_from < b.valid_from
 AND b.valid_from <= COALESCE(a.valid_to, (SELECT max(extraction_date) FROM staged_prices))
