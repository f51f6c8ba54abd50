"""Structured Streaming jobs: the weather series kept current from landed fetches."""

from citylake.streaming.weather_stream import merge_batch, read_hourly, read_series, start_weather_stream

__all__ = ["merge_batch", "read_hourly", "read_series", "start_weather_stream"]
