"""Measure stock ticker mention volume and sentiment in social media posts with Spark."""

__version__ = "0.1.0"
