"""Prediction, forecasting, clustering and change-point detection on pull-request history."""
