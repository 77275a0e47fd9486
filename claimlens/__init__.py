"""Claims reporting on Spark.

Turns a claims feed, a customer master with repeated and missing keys, and a
versioned (type-2) product table into a checked claim fact and a set of
reporting marts. Every operator takes and returns lazy DataFrames; only the
sinks, the gate and the jobs in ``plans`` run Spark actions.
"""

from claimlens.rules import BusinessRules, DEFAULT_RULES

__all__ = ["BusinessRules", "DEFAULT_RULES"]
