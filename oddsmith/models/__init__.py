"""Classifiers that predict probabilities from feature snapshots, and probability calibration."""
