"""planwise: supply/demand planning and inventory projection on Spark DataFrames."""

__version__ = "0.1.0"
