"""Early warning of invasive species from citizen-science observations, on Spark.

Subpackages:

- ``functions``: column expressions (dates, points, text cleaning, geometry).
- ``operators``: DataFrame -> DataFrame steps (versions, filters, geocoding,
  comment flagging, photo verdicts, sections, ordering, merges).
- ``sources``: readers of landed tables and pages, stored results and sinks.
- ``plans``: the jobs, each a function of (spark, base folder, parameters).
- ``streaming``: the incremental forms of ingest and the reports.
"""

__version__ = "0.2.0"
