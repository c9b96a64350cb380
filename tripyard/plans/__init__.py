"""Runnable jobs and queries over a folder of raw trip tables."""
