-- needs: latest_snapshot_per_site_day
WITH checked AS (
    SELECT *, site_id IS NOT NULL AND (price_e10 IS NULL OR price_e10 BETWEEN 100 AND 300) AS passed FROM latest_snapshot_per_site_day
), newest AS (
    SELECT site_id, max(extraction_date) AS day FROM checked WHERE passed GROUP BY site_id
)
SELECT c.site_id, c.retailer_brand, c.price_e10 AS price_e10_pence, c.price_b7 AS price_b7_pence, c.price_e5 AS price_e5_pence,
       c.price_sdv AS price_sdv_pence, c.extraction_date AS published_day,
       (SELECT count(*) FROM checked later WHERE later.site_id = c.site_id AND later.extraction_date > n.day) AS held_back
FROM checked c JOIN newest n ON c.site_id = n.site_id AND c.extraction_date = n.day
