"""Exploratory analysis of the archive: data quality, distributions and summaries."""
