"""Column functions: ids, time and number conversions, cell text and text analyzers."""
