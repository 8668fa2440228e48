"""Risk scoring, segmentation and forecasting models."""
