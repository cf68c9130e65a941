SELECT user_id, count(*) AS est_tx_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM trades
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY 200 * est_tx_count >= total_count
