WITH answers AS (
    SELECT *, {{strict_json}} AS answer FROM (SELECT *, payload AS content FROM exchange_polls)
)
SELECT * FROM {{answer_readings}}
