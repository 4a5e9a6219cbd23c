"""Readers for the landed inputs: sales lines, CSV text, customer feed, weather responses."""
