"""Convert web archives from the legacy ARC format to WARC, and read WARC."""
