-- needs: latest_snapshot_per_site_day
WITH lagged AS (
    SELECT site_id, extraction_date, price_e10, price_b7, price_e5, price_sdv,
           lag(price_e10) OVER w AS prev_e10, lag(price_b7) OVER w AS prev_b7,
           lag(price_e5) OVER w AS prev_e5, lag(price_sdv) OVER w AS prev_sdv,
           row_number() OVER w AS pos
    FROM latest_snapshot_per_site_day
    WINDOW w AS (PARTITION BY site_id ORDER BY extraction_date)
), flagged AS (
    SELECT *,
        CASE WHEN prev_e10 IS NULL OR price_e10 <> prev_e10 OR price_b7 <> prev_b7
                  OR price_e5 <> prev_e5 OR price_sdv <> prev_sdv THEN 1 ELSE 0 END AS is_new_period,
        CASE WHEN pos = 1 OR price_e10 IS DISTINCT FROM prev_e10 OR price_b7 IS DISTINCT FROM prev_b7
                  OR price_e5 IS DISTINCT FROM prev_e5 OR price_sdv IS DISTINCT FROM prev_sdv THEN 1 ELSE 0 END AS is_new_period_null_safe
    FROM lagged
)
SELECT site_id, extraction_date, price_e10, price_b7, price_e5, price_sdv,
       prev_e10, prev_b7, prev_e5, prev_sdv,
       CAST(is_new_period AS INTEGER) AS is_new_period,
       CAST(sum(is_new_period) OVER (PARTITION BY site_id ORDER BY extraction_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS period_id,
       CAST(is_new_period_null_safe AS INTEGER) AS is_new_period_null_safe,
       CAST(sum(is_new_period_null_safe) OVER (PARTITION BY site_id ORDER BY extraction_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS period_id_null_safe
FROM flagged
