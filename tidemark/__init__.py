"""tidemark: Spark-native feature engineering and binary classification.

The package profiles and cleans tables (group-wise imputation, pattern
extraction, binning, rare-level grouping, peer counts), encodes and selects
features, trains and tunes tree, kernel, logistic and naive Bayes models on
reproducible splits, and stacks their predictions. Every step is a DataFrame
operation or a ``pyspark.ml`` stage, so the same code runs on a laptop and on a
cluster.

Layout:

* ``functions``  column expressions (text patterns, bins, recodes)
* ``operators``  DataFrame operators (latest records, imputation, counts,
  profiling, encoding, selection, splits)
* ``sources``    readers and writers (Parquet tables, CSV, raw arrival lines)
* ``models``     distributed learners and their evaluation
* ``tuning``     stepwise, sweep and grid searches and trial logs
* ``plans``      the passenger-manifest recipes built from the pieces above
* ``streaming``  incremental upserts, ingestion and running aggregates
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Arrow UDFs defined in this package are shipped to executors by value, so a
# worker does not need the package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
