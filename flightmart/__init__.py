"""A flight data mart on PySpark: from raw flight records to audited tables and analytics."""

__version__ = "0.1.0"
