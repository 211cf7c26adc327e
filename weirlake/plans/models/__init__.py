"""Models built on sales events: outlier detection, segmentation, risk scoring and volume forecasting."""
