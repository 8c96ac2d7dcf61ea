"""Vehicle-bus telemetry on Spark: encode, stream, decode, align, summarise and analyse sensor frames."""

__version__ = "0.1.0"
