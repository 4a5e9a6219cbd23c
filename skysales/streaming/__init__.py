"""Structured Streaming jobs over arriving sales lines and customer feed records."""
