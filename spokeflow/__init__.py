"""spokeflow: bike-share trip analytics on Apache Spark.

Landed trip exports (CSV lines and workbook cells whose layout drifts over time)
and station feed responses go in; a deduplicated, typed trips table, a station
dimension, hourly station and route aggregates and reporting marts come out.
Every step is a DataFrame -> DataFrame function, so Catalyst plans the whole
chain and the work is spread over the cluster.
"""

__version__ = "0.1.0"
