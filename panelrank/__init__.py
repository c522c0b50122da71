"""panelrank: PySpark analytics for competition results and other entity-by-season data.

The library turns wide, multi-header season ranking sheets into a long results
table and computes from it form features, lagged training panels, leaderboards,
rank movement, Elo ratings, Kaplan-Meier and Cox survival, k-means archetypes
and boosted-tree forecasts. Every operator is a ``DataFrame -> DataFrame``
function built on Spark SQL and MLlib, so Catalyst plans the whole chain.

Packages:

* ``panelrank.functions`` - scalar Column helpers (text cleaning, number parsing, rounding, labels).
* ``panelrank.sources``   - table readers and writers, result cleaning and validation, sheet ingest.
* ``panelrank.operators`` - features, panels, ranks, events, ratings, survival, segments, forecasts, sketches.
* ``panelrank.plans``     - ready-made jobs that read the tables from a folder and run one report.
* ``panelrank.streaming`` - restartable incremental jobs (season totals, sheet ingest).
"""

__version__ = "0.1.0"
