"""aircast: air-quality analytics and forecasting on Apache Spark.

Raw hourly pollutant feeds from many monitoring stations become US air-quality
index (AQI) tables, model-ready hourly and daily features, exploratory
summaries, trained forecasters, three-day forecasts and health alerts.  Every
step is a DataFrame-to-DataFrame function keyed by ``station_id`` so that one
job serves any number of stations.

Sub-packages:

* ``functions``  - Column expressions (AQI scales, bands, time handling).
* ``sources``    - table loading, provider payload parsing, CSV and feature store I/O.
* ``operators``  - cleaning, features, analytics, forecasts, registry queries.
* ``models``     - splits, scaling, forecasters, metrics and explanations.
* ``streaming``  - Structured Streaming ingest and incremental refresh.
* ``plans``      - named jobs that read the landed tables from a folder.
"""

__version__ = "0.1.0"
