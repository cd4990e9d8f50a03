"""Daily demand forecasting and evaluation of issued forecasts against actuals."""
