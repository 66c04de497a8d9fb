"""Analytic operators: DataFrame in, DataFrame out, no data through the driver."""
