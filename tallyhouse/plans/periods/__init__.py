"""Period comparisons and the reporting calendar."""
