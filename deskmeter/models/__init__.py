"""Predictive, forecasting and explanatory models. Features are built by Spark plans and models are fitted by Spark ML.

Supervised models are saved to a `store` and always reloaded from it before scoring. With `refit=False`, the latest
saved model is reused instead of retraining.
"""
