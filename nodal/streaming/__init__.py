"""Event-time windows with a per-message watermark, and the hourly streaming jobs."""
