"""tarmac: flight-listing and punctuality analytics as Spark DataFrame jobs.

Stored listing and detail pages become typed sighting and detail tables;
repeated polls merge into daily slices (in batch or with Structured
Streaming); flight, airport and route tables keep stable prefixed IDs; local
times convert to UTC through a fixed-offset zone table; and late-arrival rates
compare carriers, flight numbers and routes.

Layout:
  functions/  column expressions (text cleaning, dates, clocks, hours, IDs)
  operators/  DataFrame -> DataFrame operators (dedup, merge, numbering,
              extraction, delays, places)
  sources/    CSV, JDBC, partitioned Parquet and the layered table store
  plans/      whole jobs of (spark, root) that read stored tables and write
              their results
  streaming/  the Structured Streaming listing ingest
"""

__all__ = ["schemas"]
