"""The models: staging views, hourly tables, marts and analyses."""
