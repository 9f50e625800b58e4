"""Poster URL lookup, download, labelling and preprocessing."""
