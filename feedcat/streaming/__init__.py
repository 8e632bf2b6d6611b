"""Streaming jobs: the catalogue and reports maintained as data arrives."""
