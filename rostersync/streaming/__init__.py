"""Structured Streaming jobs over landed responses: decoding, de-duplication, monitoring and sync."""
