"""sensorflow: keyed sensor-event analytics on Spark DataFrames and Structured Streaming.

Operators take and return DataFrames. Order-sensitive operators (rolling aggregates,
alerts, late-data policies) follow an explicit arrival-order column such as ``seq`` and
split hot keys into ordered chunks so that no single task receives a whole heavy key.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
