"""Analytics on the bar store: resampling, returns, indicators and comparisons."""
