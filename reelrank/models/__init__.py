"""Models that can be fitted on DataFrames, saved, loaded and applied to new data."""
