"""A PySpark data lake (landing, bronze, silver and gold) for trades and exchange prices."""

__version__ = "0.1.0"
