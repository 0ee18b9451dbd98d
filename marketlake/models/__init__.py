"""Models trained on quotes: forecasting, clustering, factor analysis and anomaly detection."""
