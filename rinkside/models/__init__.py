"""Training, tuning, backtesting and inference for the home-win models."""
