"""Prediction and clustering models built with Spark MLlib."""
