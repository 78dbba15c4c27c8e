"""Duration features, splits and the distributed regressor."""
