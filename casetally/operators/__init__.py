"""DataFrame operators: reshaping, location resolution, series windows, report aggregates, forecasts."""
