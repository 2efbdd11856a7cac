"""Spark-native diagnosis and forecasting for fleets of solar inverters.

Every operator takes and returns Spark DataFrames. Raw logger messages are
cleaned into a long telemetry table (one row per inverter and reading time),
and every analysis - profiles, PCA, clustering, density anomalies, regression,
Holt-Winters forecasts and the capacity gap - runs per plant or per inverter
as grouped Spark jobs, so the same code serves one site or thousands.
"""

__version__ = "0.4.0"
