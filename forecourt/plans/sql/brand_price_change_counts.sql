-- needs: staged_prices, latest_snapshot_per_site_day
WITH lagged AS (
    SELECT extraction_date, retailer_brand,
           row_number() OVER w AS pos,
           price_e10 IS DISTINCT FROM lag(price_e10) OVER w OR price_b7 IS DISTINCT FROM lag(price_b7) OVER w
             OR price_e5 IS DISTINCT FROM lag(price_e5) OVER w OR price_sdv IS DISTINCT FROM lag(price_sdv) OVER w AS differs
    FROM latest_snapshot_per_site_day
    WINDOW w AS (PARTITION BY site_id ORDER BY extraction_date)
)
SELECT extraction_date, retailer_brand,
       CAST(count(*) AS BIGINT) AS sites,
       CAST(count(*) FILTER (WHERE pos > 1 AND differs) AS BIGINT) AS changed_sites,
       CAST(count(*) FILTER (WHERE pos = 1) AS BIGINT) AS first_seen
FROM lagged
GROUP BY extraction_date, retailer_brand
