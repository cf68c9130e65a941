WITH market AS (
    SELECT event_ts AS tick_ts, max(last_price) AS tick_price
    FROM {{priced_ticks}}
    WHERE quote_symbol = 'USD'
    GROUP BY ALL
)
SELECT transaction_id, event_ts, price,
    CASE WHEN tick_ts >= event_ts - INTERVAL 2 HOUR THEN tick_ts END AS market_ts,
    CASE WHEN market_ts IS NOT NULL THEN tick_price END AS market_price,
    price / market_price AS price_ratio
FROM trades ASOF LEFT JOIN market ON event_ts >= tick_ts
