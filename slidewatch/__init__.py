"""slidewatch: a PySpark engine that turns archived news coverage into a geocoded
inventory of landslide reports.

The package is a set of DataFrame -> DataFrame jobs grouped by concern:

- ``sources``    readers for the raw tables, the outside-call fetcher, and sinks
- ``functions``  column expressions (text cleaning, dates, coordinates, similarity)
- ``operators``  table-level jobs (feeds, pages, extraction, mentions, gazetteer,
                 geocoding, points of interest, inventory, incident grouping, reports)
- ``plans``      the four stages (harvest, extract, geocode, publish) and their chain
- ``streaming``  Structured Streaming ingest and monitoring jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's UDF and mapInPandas code to Python workers by value, so executors
# need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
