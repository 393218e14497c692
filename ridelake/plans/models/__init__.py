"""Models fitted to the ride readings."""
