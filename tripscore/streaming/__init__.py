"""Structured Streaming jobs over the flight feed and the trip-request stream."""
