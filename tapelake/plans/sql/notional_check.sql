SELECT *, if(notional IS NULL, 'missing', 'mismatch') AS problem
FROM (
    SELECT transaction_id, event_ts, price, volume, notional,
        round(
            TRY_CAST(price::VARCHAR AS DECIMAL(19, 9))
                * TRY_CAST(volume::VARCHAR AS DECIMAL(19, 9)),
            2
        )::DOUBLE AS expected_notional
    FROM trades
    WHERE abs(price) < 1e9 AND abs(volume) < 1e9
)
WHERE notional IS NULL OR NOT isfinite(notional) OR abs(notional - expected_notional) > 0.015
