-- needs: staged_prices, latest_snapshot_per_site_day, price_change_flags
SELECT site_id,
       price_e10 AS price_e10_pence, CAST(round(price_e10 * 0.01, 2) AS DECIMAL(10,2)) AS price_e10_gbp,
       price_b7 AS price_b7_pence, CAST(round(price_b7 * 0.01, 2) AS DECIMAL(10,2)) AS price_b7_gbp,
       price_e5 AS price_e5_pence, CAST(round(price_e5 * 0.01, 2) AS DECIMAL(10,2)) AS price_e5_gbp,
       price_sdv AS price_sdv_pence, CAST(round(price_sdv * 0.01, 2) AS DECIMAL(10,2)) AS price_sdv_gbp,
       min(extraction_date) AS valid_from,
       CASE WHEN max(extraction_date) = (SELECT max(extraction_date) FROM staged_prices) THEN NULL
            ELSE max(extraction_date) END AS valid_to
FROM price_change_flags
GROUP BY site_id, period_id, price_e10, price_b7, price_e5, price_sdv
