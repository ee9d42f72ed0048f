"""Evaluation of probability forecasts: accuracy, calibration, bias and paired comparisons.

The operators take a DataFrame of forecasts with the probability ``p`` and the binary outcome
``y``, as returned by ``forecasts.scored``, and the grouping columns ``by``.
"""
