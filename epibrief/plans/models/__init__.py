"""Models fitted to the feeds: gap filling, smoothing, forecasting and epidemic curve analysis."""
