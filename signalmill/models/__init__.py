"""Forecasters that fit many time series in parallel, and regressors that fit a single large table."""
