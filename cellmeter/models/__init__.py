"""Models trained on usage and price data: segmentation, forecasting and anomaly detection."""
