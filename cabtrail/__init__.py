"""cabtrail: Spark jobs for taxi GPS feeds.

Raw position messages become validated points, are fenced, indexed by
geohash cell and time, cut into half-hour segments and daily
trajectories, scanned for passenger pickups and drop-offs, and written as
keyed Parquet tables, CSV and Avro exports and JSON search documents.
Every step is a ``DataFrame -> DataFrame`` function shared by batch jobs
and Structured Streaming queries.
"""

__version__ = "0.1.0"
