"""Statistical trade models: regression, forecasting, market segmentation, similarity and label classification."""
