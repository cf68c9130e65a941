-- The rows of answers(exchange, answer) with their ticker object, price, quote and parse error.
WITH located AS (
    SELECT *, CASE exchange
        WHEN 'binance' THEN answer
        WHEN 'kraken' THEN json_extract(answer, '$.result.*')[1]
        WHEN 'okx' THEN json_extract(answer, '$.data[0]')
        WHEN 'bybit' THEN json_extract(answer, '$.result.list[0]')
    END AS ticker
    FROM answers
), judged AS (
    SELECT *,
        json_extract(ticker, CASE exchange
            WHEN 'kraken' THEN '$.c[0]' WHEN 'okx' THEN '$.last' ELSE '$.lastPrice'
        END) AS price_value,
        CASE
            WHEN exchange NOT IN ('binance', 'kraken', 'okx', 'bybit') THEN 'unknown_exchange'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'payload_not_dict'
            WHEN exchange = 'kraken' THEN CASE
                WHEN json_array_length(answer, '$.error') > 0 THEN 'kraken_error='
                    || CASE json_type(answer, '$.error[0]')
                        WHEN 'VARCHAR' THEN '''' || (answer ->> '$.error[0]') || ''''
                        WHEN 'BOOLEAN' THEN if((answer ->> '$.error[0]') = 'true', 'True', 'False')
                        ELSE coalesce(answer ->> '$.error[0]', 'None')
                    END
                WHEN coalesce(len(json_keys(answer, '$.result')), 0) = 0
                    THEN 'kraken_missing_result'
                WHEN json_type(ticker) IS DISTINCT FROM 'OBJECT' THEN 'kraken_ticker_not_dict'
                WHEN coalesce(json_array_length(ticker, '$.c'), 0) = 0 THEN 'kraken_missing_close'
            END
            WHEN exchange = 'okx' THEN CASE
                WHEN coalesce(json_array_length(answer, '$.data'), 0) = 0 THEN 'okx_missing_data'
                WHEN json_type(ticker) IS DISTINCT FROM 'OBJECT' THEN 'okx_data0_not_dict'
            END
            WHEN exchange = 'bybit' THEN CASE
                WHEN json_type(answer, '$.result') IS DISTINCT FROM 'OBJECT'
                    THEN 'bybit_missing_result'
                WHEN coalesce(json_array_length(answer, '$.result.list'), 0) = 0
                    THEN 'bybit_missing_list'
                WHEN json_type(ticker) IS DISTINCT FROM 'OBJECT' THEN 'bybit_list0_not_dict'
            END
        END AS parse_error
    FROM located
)
SELECT *,
    CASE
        WHEN parse_error IS NOT NULL THEN NULL
        WHEN json_type(price_value) = 'BOOLEAN' THEN (price_value::VARCHAR = 'true')::DOUBLE
        ELSE TRY_CAST(json_extract_string(price_value, '$') AS DOUBLE)
    END AS last_price,
    CASE WHEN parse_error IS NULL THEN if(exchange = 'kraken', 'USD', 'USDT') END AS quote_symbol
FROM judged
