"""Structured Streaming landing, cleaning, revenue, windowed counts and de-duplication."""
