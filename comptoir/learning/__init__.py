"""Forecasting, prediction and clustering models.

The models follow the same pattern. Spark first aggregates training rows with identical features into
weighted *cells*, whose count does not grow with the data. MLlib trains on those cells only, and the
fitted model is applied to every row as a plain column expression.
"""
