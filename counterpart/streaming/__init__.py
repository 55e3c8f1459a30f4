"""Streaming comparisons that update incrementally as data arrives."""
