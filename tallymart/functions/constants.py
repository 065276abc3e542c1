"""Embed small lookup tables as literals in a query plan."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: list | dict, data_type: str) -> Column:
    """Convert a nested list or dict to a single literal.

    Unlike `lit`, which creates one expression per element, this is constant-folded to a single
    value during planning. Plans that differ only in that value share their generated code.
    """
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )
