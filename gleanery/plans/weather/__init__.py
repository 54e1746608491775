"""Temperature extraction from weather pages, and correlation with taxi demand."""
