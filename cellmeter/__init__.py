"""Usage, billing, customer and exchange-rate processing for a mobile network, on Apache Spark."""

__version__ = "0.1.0"
