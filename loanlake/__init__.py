"""loanlake: consumer-loan analytics as composable Spark DataFrame jobs.

Raw loan deliveries (headed CSV text) are conformed into a typed, year
partitioned bronze table, cleaned into a silver table, profiled, checked
against data-quality rules and summarised into portfolio metrics.  Every
step is a ``DataFrame -> DataFrame`` function built from Spark's built-in
expressions, so Catalyst plans, prunes and pushes down the whole chain.
"""

__all__ = ["schema"]
