"""DataFrame-to-DataFrame operators on trades, candles and return series."""
