-- needs: staged_prices, latest_snapshot_per_site_day, price_change_flags, price_history, station_dimension
SELECT table_name, check_name, column_name, severity, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
    SELECT 'stations' AS table_name, 'not_null' AS check_name, 'site_id' AS column_name, 'error' AS severity,
           CAST((SELECT count(*) FROM station_dimension WHERE site_id IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'stations', 'unique', 'site_id', 'error',
           (SELECT count(*) FROM (SELECT site_id FROM station_dimension WHERE site_id IS NOT NULL GROUP BY site_id HAVING count(*) > 1))
    UNION ALL SELECT 'history', 'not_null', 'site_id', 'error', (SELECT count(*) FROM price_history WHERE site_id IS NULL)
    UNION ALL SELECT 'history', 'not_null', 'valid_from', 'error', (SELECT count(*) FROM price_history WHERE valid_from IS NULL)
    UNION ALL SELECT 'history', 'not_null', 'price_e10_pence', 'warn', (SELECT count(*) FROM price_history WHERE price_e10_pence IS NULL)
    UNION ALL SELECT 'history', 'relationships', 'site_id', 'error',
           (SELECT count(*) FROM price_history h WHERE h.site_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM station_dimension s WHERE s.site_id = h.site_id))
    UNION ALL SELECT 'history', 'accepted_range', 'price_e10_pence', 'error',
           (SELECT count(*) FROM price_history WHERE price_e10_pence < 100 OR price_e10_pence > 300)
    UNION ALL SELECT 'history', 'unique_combination', 'site_id,valid_from', 'error',
           (SELECT count(*) FROM (SELECT site_id, valid_from FROM price_history GROUP BY site_id, valid_from HAVING count(*) > 1))
) checks
