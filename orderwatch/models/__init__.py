"""Forecasting and segmentation models trained on the exports."""
