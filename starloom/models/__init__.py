"""Machine learning models for segmentation, recommendation, forecasting and risk scoring."""
