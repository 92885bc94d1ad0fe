"""Models fitted on the order history: trends, predictions, segments and recommendations."""
