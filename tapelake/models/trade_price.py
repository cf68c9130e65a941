"""Estimate trade prices from market data, a far more accurate imputation than the batch mean."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.functions.numbers import is_positive
from tapelake.functions.times import utc_literal
from tapelake.models.fitting import fit_ridge_weights, bounded_log_ratio
from tapelake.models.market_level import with_market_features

# Trades with a larger absolute log premium are mistyped or stale, so the regression excludes them.
_MAX_PREMIUM = 0.05


@dataclass(frozen=True)
class TradePriceModel:
    """Predicts ``level * exp(drift_weight * drift + premium)``, falling back to the mean price."""

    drift_weight: float
    premium: float
    mean_price: float | None

    @classmethod
    def fit(cls, trades: DataFrame) -> "TradePriceModel":
        """Fit the model on trades with the ``level`` and ``drift`` market features."""
        premium = bounded_log_ratio(F.col("price"), F.col("level"), _MAX_PREMIUM)
        valid_mask = F.when(premium.isNotNull(), 1.0)
        weights_agg = fit_ridge_weights(
            premium, valid_mask * F.col("drift"), valid_mask, penalty=1e-5
        )
        weights, mean_price = trades.agg(weights_agg, F.avg("price")).first()
        return cls(*weights, mean_price)

    def estimate(self) -> Column:
        """Return the price estimated from the ``level`` and ``drift`` columns."""
        market_estimate = F.col("level") * F.exp(
            self.drift_weight * F.col("drift") + self.premium
        )
        return F.coalesce(market_estimate, F.lit(self.mean_price))


def estimate_holdout_prices(
    trades: DataFrame, ticks: DataFrame, split_date: date
) -> DataFrame:
    """Train on the trades before ``split_date`` and estimate prices for the remaining trades."""
    features = with_market_features(trades.filter(is_positive("price")), ticks)
    is_train = F.col("event_ts") < utc_literal(split_date)
    model = TradePriceModel.fit(features.filter(is_train))
    return features.filter(~is_train & F.lit(model.mean_price is not None)).select(
        "transaction_id",
        "event_ts",
        "price",
        F.lit(model.mean_price).cast("double").alias("baseline_price"),
        model.estimate().alias("predicted_price"),
    )
