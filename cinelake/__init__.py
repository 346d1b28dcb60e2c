"""cinelake: a Spark-native film-catalogue analytics engine.

The package ingests monthly discover-API pages, loads them idempotently into a
month-partitioned film table, enriches revenue from logged detail lookups and
derives the popularity-versus-revenue analytics (per title, per genre and year,
and the interactive dashboard figures) with the DataFrame and Structured
Streaming APIs.

Layout:

* ``functions``  - column expressions (correlation, strength labels, month ranges,
  raw file names).
* ``sources``    - table readers, payload parsers, file sinks and the warehouse.
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, analysis,
  dashboard, ingest, enrichment).
* ``plans``      - jobs over a folder of tables, stand-in inputs and the refresh
  pipelines that write the warehouse.
* ``streaming``  - the file-arrival stream that refreshes months as runs land.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
