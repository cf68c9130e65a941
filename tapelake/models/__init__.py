"""Estimation, forecasting, segmentation and scoring models fitted with Spark aggregations."""
