"""Trade rollups exposed as views for analysts who work in SQL."""

from pyspark.sql import DataFrame

# Pre-aggregate trades to avoid skew, so the join sees at most one row per user and day.
_ROLLUP_SQL_TEMPLATE = """
CREATE OR REPLACE TEMPORARY VIEW {view} AS
WITH totals AS (
    SELECT {grain}, sum(price) AS price, sum(volume) AS volume, sum(notional) AS notional,
           count(*) AS trades
    FROM (SELECT *, window(event_ts, '1 {unit}').start AS {unit}_ts FROM trades)
    GROUP BY {grain}
)
SELECT {keys},
       sum(price) / sum(trades) AS avg_price,
       sum(volume) AS total_volume,
       sum(notional) AS total_notional,
       sum(trades) AS tx_count
FROM {source}
GROUP BY {keys}
"""

VIEWS = {
    "gold_hourly": {
        "unit": "hour",
        "grain": "hour_ts",
        "keys": "hour_ts",
        "source": "totals",
    },
    "gold_daily": {
        "unit": "day",
        "grain": "day_ts",
        "keys": "day_ts",
        "source": "totals",
    },
    "gold_country_daily": {
        "unit": "day",
        "grain": "day_ts, user_id",
        "keys": "day_ts, country_code",
        "source": "totals JOIN users USING (user_id)",
    },
}


def register_views(trades: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Create or replace temp views for ``trades``, ``users`` and ``VIEWS``, and return the rollups."""
    spark = trades.sparkSession
    trades.createOrReplaceTempView("trades")
    users.createOrReplaceTempView("users")
    for view, template_params in VIEWS.items():
        spark.sql(_ROLLUP_SQL_TEMPLATE.format(view=view, **template_params))
    return {view: spark.table(view) for view in VIEWS}
