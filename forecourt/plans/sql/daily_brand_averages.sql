-- needs: staged_prices
WITH sums AS (
    SELECT extraction_date, retailer_brand,
           CAST(sum(CAST(price_e10 * 10000 AS HUGEINT)) AS HUGEINT) AS s_e10, count(price_e10) AS n_e10,
           CAST(sum(CAST(price_b7 * 10000 AS HUGEINT)) AS HUGEINT) AS s_b7, count(price_b7) AS n_b7,
           count(DISTINCT site_id) AS station_count
    FROM staged_prices
    GROUP BY extraction_date, retailer_brand
)
SELECT extraction_date, retailer_brand,
       CAST(CAST(sign(s_e10) * ((2 * abs(s_e10) * 10000 + n_e10) // (2 * n_e10)) AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(16,8)) AS avg_price_e10_pence,
       CAST(CAST(sign(s_e10) * ((2 * abs(s_e10) + n_e10 * 10000) // (2 * n_e10 * 10000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_price_e10_gbp,
       CAST(CAST(sign(s_b7) * ((2 * abs(s_b7) * 10000 + n_b7) // (2 * n_b7)) AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(16,8)) AS avg_price_b7_pence,
       CAST(CAST(sign(s_b7) * ((2 * abs(s_b7) + n_b7 * 10000) // (2 * n_b7 * 10000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS avg_price_b7_gbp,
       CAST(station_count AS BIGINT) AS station_count
FROM sums
ORDER BY extraction_date DESC, avg_price_e10_pence ASC NULLS LAST
