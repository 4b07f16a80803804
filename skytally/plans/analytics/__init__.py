"""Weather statistics from the lake: hourly and daily summaries, trends, heat and provider comparisons."""
