"""Regression models for trip duration and fare: features, splits, training and scoring."""
