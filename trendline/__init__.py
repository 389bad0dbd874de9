"""trendline: Spark jobs for daily trending-video charts.

Fetched chart pages are replayed into per-region snapshots, landed as JSON
documents, flattened into a typed fact table of chart appearances and
summarised by channel and by region, in batch or as a stream.
"""

__all__ = ["schemas"]
