"""tessera: a Spark-native engine for curating a hierarchical procurement catalogue.

The catalogue has four levels: group -> class -> PDM (a descriptive template) -> item.
Classes and PDMs arrive as paged CSV feeds, items as keyed JSON responses. The library
lands, checks and refines them through bronze, silver and gold layers with composable
DataFrame operators, and answers analytical questions about the curated catalogue.

Sub-packages:

* ``functions``  - Column expressions (code/label splitting, label cleaning, normalisation).
* ``sources``    - Feeds, landing folders, layer tables and report exports.
* ``operators``  - DataFrame -> DataFrame operators (dedupe, enrich, counts, versions, ...).
* ``plans``      - The catalogue stages and the jobs built from them, one per question.
* ``streaming``  - Structured Streaming jobs over the item feed and the request log.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (pandas UDFs, mapInPandas helpers) are shipped by
# value, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
