"""tankwatch: fuel-tank telemetry analytics on Spark.

From gauge readings and alarm versions it finds every tank's latest state,
flags low stock and stores that stopped reporting, decodes active alarms,
maintains per-tank warning levels, builds the tank master from setup exports,
and colours the fill and water meters, as DataFrame and Structured Streaming
jobs. ``tankwatch.jobs`` holds the runnable jobs; the subpackages hold the
operators they are built from.
"""

__version__ = "0.1.0"
