"""Sessionization, load forecasting and visitor prediction on Spark for load-balancer access logs."""

__version__ = "0.1.0"
