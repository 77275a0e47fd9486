"""Customer name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the name the customer system generates for an id.
CANONICAL_NAME_PREFIX = "Customer_"


def canonical_name(customer_id: Column) -> Column:
    """The generated name for an id: the prefix followed by the id in decimal."""
    return F.concat(F.lit(CANONICAL_NAME_PREFIX), customer_id.cast("string"))


def is_canonical_name(name: Column, customer_id: Column) -> Column:
    """True when the name is exactly the generated one; NULL if either side is NULL."""
    return name == canonical_name(customer_id)
