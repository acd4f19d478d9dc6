"""Operators that prepare text corpora for training language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* IDs may be null or duplicated, and null IDs sort last;
* other columns pass through, unless overwritten by an output column with the same name;
* empty input produces an empty result with the usual output schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so operators tolerate executor loss
at any time. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
