"""reelhouse: star-schema loading and catalogue analytics on Spark DataFrames.

The library loads video-catalogue exports (CSV files or staged tables), cleanses
them, builds a star schema with deterministic surrogate keys, removes duplicate
facts, checks integrity rules and publishes versioned Parquet snapshots. On top
of the published star it offers the catalogue analyses: format mix, growth and
seasonality, running-time trends, rating breakdowns and rankings over
multi-valued attributes (country, director, genre) in substring or token mode.
"""

__version__ = "0.1.0"
