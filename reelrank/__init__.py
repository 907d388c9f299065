"""Film charts and recommendations as Spark jobs."""

__version__ = "0.1.0"
