"""Exchange rates: candles, indicators, derived rates and quote quality."""
