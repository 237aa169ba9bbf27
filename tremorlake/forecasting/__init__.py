"""Forecasting and model explanations for daily time series.

Two learners implement the same interface (``fit``, ``backtest`` and ``trial_errors``):

* ``pooled`` fits one MLlib model per metric on the samples of all its series;
* ``per_series`` fits a small ensemble for every series, thousands at a time, in a single pass.
"""
