"""cinelake: a Spark-native batch and streaming engine for messy film catalog exports.

It turns raw film metadata exports into a typed, key-checked relational model
(films, genres, production companies and their combination bridges), ranks
films by their budget-to-revenue ratio, attaches article abstracts taken from a
stored page fetch log or an abstract dump, and publishes the result as
versioned Parquet tables or over JDBC.

Sub-packages:

* ``functions`` - column expressions and small per-value helpers
  (cleaning, URLs, Python-literal lists, HTML paragraphs).
* ``sources`` - readers for the raw tables and the landing folder
  (plain, gzip and zip files, CSV and XML).
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks
  (list normalisation, ranking, top-k, key checks, sketches, page matching).
* ``plans`` - the composed jobs and reports, each a function of
  ``(spark, folder)`` that returns a DataFrame.
* ``sinks`` - versioned all-or-nothing publishing and the JDBC writer.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks (the literal parser, the HTML and archive
# readers) are shipped with their code, so Python workers need not be able
# to import this package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
