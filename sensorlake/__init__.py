"""Air and noise sensor telemetry on Apache Spark.

Messages are decoded into Bronze, cleaned and labelled into Silver, and aggregated into Gold. The package also
provides device fault detection, maps, alerts and small ML models. Importing it does not start a session or any jobs.
"""

__version__ = "0.1.0"
