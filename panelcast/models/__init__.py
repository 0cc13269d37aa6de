"""Configuration, backtesting, tuning and inference for the five learned forecasting models."""
