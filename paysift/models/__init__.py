"""The logistic-regression baseline for fraud: training, tuning, backtesting and scoring."""
