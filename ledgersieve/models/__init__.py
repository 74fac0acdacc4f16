"""Fraud models: preprocessing, the two classifiers and probability calibration."""
