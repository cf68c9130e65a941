SELECT period_ts, tx_count, coalesce(tick_count, 0) AS tick_count, trade_vwap, market_price,
    trade_vwap / market_price NOT BETWEEN 0.99::DOUBLE AND 1.01::DOUBLE AS off_market
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) AS period_ts, count(*) AS tx_count,
        sum(price * volume) / sum(volume) AS trade_vwap
    FROM trades
    WHERE isfinite(price) AND isfinite(volume) AND price > 0 AND volume > 0
    GROUP BY ALL
)
LEFT JOIN (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) AS period_ts, count(*) AS tick_count,
        avg(last_price) AS market_price
    FROM {{priced_ticks}}
    WHERE quote_symbol = 'USD'
    GROUP BY ALL
) USING (period_ts)
