"""Models for segmentation, prediction, recommendation and forecasting."""
