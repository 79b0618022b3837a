"""Models built on warehouse data: segmentation, forecasting, recommendations and anomaly detection."""
