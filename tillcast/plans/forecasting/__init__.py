"""Forecasting daily demand and evaluating issued forecasts."""
