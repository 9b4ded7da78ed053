"""vigil: card-transaction fraud screening on Spark.

The library applies location, amount, velocity and account-age rules,
engineers features, scores transactions with an isolation forest and a
random forest, blends the signals into one risk score, evaluates every
detector against labels, screens merchant names against an allow-list and
produces the summary and distribution tables behind fraud dashboards.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans and distributes the work.
"""

from vigil.config import Settings

__all__ = ["Settings"]
