"""storetag: multi-label tagging of retail stores with the drink categories they sell.

The library is a set of DataFrame-to-DataFrame functions grouped by purpose:

* ``storetag.sources``   table schemas, readers and sinks (Parquet, CSV, JDBC, lake tables)
* ``storetag.functions`` column expressions shared by many operators (seeded hashing, thresholds)
* ``storetag.operators`` the data work: extracts, quality checks, sampling, text, models, ensembles
* ``storetag.plans``     jobs that read a folder of tables and compose the operators end to end
* ``storetag.streaming`` Structured Streaming versions of the stock-log jobs
"""

from storetag.vocab import LABELS, FLAG_COLUMNS, SCORE_COLUMNS, PRED_COLUMNS

__all__ = ["LABELS", "FLAG_COLUMNS", "SCORE_COLUMNS", "PRED_COLUMNS"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (pandas batch functions) are shipped by value with
# each job, so executors need not have this package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
