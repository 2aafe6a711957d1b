"""quire: text and keyed-table analytics on Spark DataFrames.

The package loads delimited and plain text, keeps last-write-wins tables keyed
by partition and clustering columns, runs token and wildcard search with facet
counts, counts words with stop-word removal and top-k ranking, and keeps
windowed word and event counts over Structured Streaming.

Sub-packages:

* ``functions``  column expressions (word splitting, search tokens, delimited
  record parsing, display formatting)
* ``sources``    readers for tables, text files and literal rows
* ``operators``  DataFrame-to-DataFrame building blocks (keyed tables,
  search, word counts, ordering, user functions)
* ``plans``      end-to-end batch jobs, one function per job
* ``streaming``  stream sources, windowed aggregations and idempotent sinks
* ``jobs``       the catalog of runnable jobs; ``python -m quire list`` shows it
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions from this package travel to the executors by value, so Python
# workers need no installed copy of the package to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
