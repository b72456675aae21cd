"""Estimation, forecasting and clustering models trained on the archive.

Predictive models take a ``cutoff`` and train only on earlier report dates, so their predictions
for later dates can be backtested against actual outcomes.
"""
