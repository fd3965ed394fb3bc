"""Customer insights and film offers for a rental shop's marketing campaigns, built on Apache Spark."""

__version__ = "0.1.0"
