"""ridelens: Spark-native analytics for for-hire ride trip records.

Raw monthly trip files are reduced to two stored aggregates, an hourly cube of
additive measures and a per-zone trip summary. Operations, market-share and
demand-driver reports are lazy DataFrame plans over those aggregates.

Subpackages:
    sources    readers for trips, zone lookup, zone shapes, weather, search
               interest and the holiday calendar
    functions  column-level helpers (calendar buckets, labels, line fits)
    operators  DataFrame-in, DataFrame-out operators
    plans      runnable jobs taking (spark, tables_dir)
    streaming  continuously maintained cube and zone summary
"""

__version__ = "0.1.0"
