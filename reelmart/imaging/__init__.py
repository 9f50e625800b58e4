"""Decoding and resampling of poster images in Arrow batches."""
