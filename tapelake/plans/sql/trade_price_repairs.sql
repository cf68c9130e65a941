WITH records AS {{bronze_records}}, market AS (
    SELECT event_ts AS tick_ts, max(last_price) AS tick_price
    FROM records
    WHERE is_tick AND quote_symbol = 'USD' AND isfinite(last_price) AND last_price > 0
    GROUP BY ALL
)
SELECT file_path, transaction_id, event_ts,
    CASE WHEN isfinite(notional) AND notional >= 1 AND isfinite(volume) AND volume > 0
        THEN notional / volume END AS implied_price,
    CASE WHEN tick_ts >= event_ts - INTERVAL 2 HOUR THEN tick_price END AS market_price,
    coalesce(implied_price, market_price) AS repaired_price,
    CASE WHEN implied_price IS NOT NULL THEN 'notional' WHEN market_price IS NOT NULL THEN 'market'
        END AS source
FROM (SELECT * FROM records WHERE is_trade AND price IS NULL)
ASOF LEFT JOIN market ON event_ts >= tick_ts
