-- needs: staged_prices
SELECT *, COALESCE(price_e10 < 100 OR price_e10 > 250, FALSE) AS is_suspicious_price
FROM staged_prices
