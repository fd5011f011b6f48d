"""panelcast: point-in-time features and forecasting over daily entity feeds, on Spark.

The library turns a daily delivery of JSON feeds into tidy date-by-entity panels, computes
lags and trailing statistics from only what was known on each date, and trains, blends and
scores multi-target forecasts. Every step is a DataFrame or Spark SQL plan so that the work
is partitioned and shuffled by Spark, never gathered on one machine.

Layout:

- ``sources``: reading the raw tables and the delivery envelope, storing panels.
- ``functions``: column expressions (numeric coercion, codes, encoders, date helpers).
- ``operators``: reusable DataFrame -> DataFrame operators (panels, point-in-time windows,
  event statistics, calendar, profiling).
- ``plans``: the named jobs of the baseball engagement preset, each a function of
  ``(spark, root)`` where ``root`` is the folder that holds the input tables.
- ``streaming``: Structured Streaming jobs that keep panels and forecasts current.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas UDFs, mapInPandas) receive the library's functions by value, so that
# executors can run them whether or not the package is installed where they run.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
