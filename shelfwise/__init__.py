"""shelfwise: store-inventory analytics on Spark DataFrames.

Reports on count accuracy, stock turnover, shrinkage, replenishment, suppliers,
stockouts and returns are plain functions from DataFrames to a DataFrame.
Loaders in ``shelfwise.sources`` read the store tables with declared schemas,
``shelfwise.plans`` runs groups of reports and stores them by reporting date,
and ``shelfwise.streaming`` holds the live jobs over till and count feeds.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
