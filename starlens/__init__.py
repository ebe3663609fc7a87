"""starlens: turn messy sales, inventory and HR sheets into an analysis-ready warehouse on Spark."""

__version__ = "0.1.0"
