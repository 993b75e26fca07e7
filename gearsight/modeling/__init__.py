"""The damage classifier: feature stages, gradient-boosted trees, tuning and scoring."""
