"""Models trained on purchase history: price bands, segmentation, forecasts and recommendations."""
