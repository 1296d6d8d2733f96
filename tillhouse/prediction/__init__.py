"""Models trained on warehouse data: segmentation, forecasting, categorisation, propensity and recommendations."""
