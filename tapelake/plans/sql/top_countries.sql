SELECT country_code,
    row_number() OVER (ORDER BY round(total_notional, 2) DESC, country_code)::INT AS position,
    total_notional, total_volume, tx_count
FROM (
    SELECT country_code, coalesce(sum(notional), 0) AS total_notional,
        coalesce(sum(volume), 0) AS total_volume, count(*) AS tx_count
    FROM trades JOIN user_registry USING (user_id)
    WHERE event_ts::DATE BETWEEN '2025-12-22' AND '2026-01-11'
    GROUP BY ALL
)
QUALIFY position <= 10
