-- needs: staged_prices, latest_snapshot_per_site_day, price_change_flags, price_history, station_dimension, current_prices_with_stations
SELECT retailer_brand, CAST(rank AS INTEGER) AS rank, site_id, station_name, postcode, price_e10_pence,
       CAST(round(price_e10_pence * 0.01, 2) AS DECIMAL(10,2)) AS price_e10_gbp
FROM (
    SELECT *, row_number() OVER (PARTITION BY retailer_brand ORDER BY price_e10_pence, site_id, valid_from) AS rank
    FROM current_prices_with_stations
    WHERE price_e10_pence BETWEEN 100 AND 250
) ranked
WHERE rank <= 5
