"""Models fitted to responses: item calibration, response times, prediction and clustering."""
