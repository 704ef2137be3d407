"""Forecasting models. Spark builds features, distributes SKUs across tasks and scores results."""
