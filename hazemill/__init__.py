"""Air-quality analytics on Spark, from raw sensor pages to forecasts and risk-map tables."""
