"""Models trained on rental history: preferences, segmentation, churn, genre prediction and demand forecasting."""
