"""Short-term forecasting and climate clustering. No forecast uses readings observed after its origin time."""
