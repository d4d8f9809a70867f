"""turfline: a PySpark library that turns scraped American-football statistics and
game-weather tables into typed, modeled tables and reports.

Layers:

* staging  - the tables as loaded from the raw files (dirty numbers stay text);
* modeled  - projected, NULL-key rows dropped, exact repeats removed;
* cleaned  - typed columns under declared schemas.

Everything is expressed with DataFrame / Spark SQL operators so that Catalyst
prunes columns, pushes filters into the Parquet scan and plans joins and
aggregations for the cluster at hand.
"""

__version__ = "0.1.0"
