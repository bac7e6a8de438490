"""Small per-zone lookups, embedded in a query as literals to avoid a join."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.validity import MAX_ZONE_ID


def lookup_by_zone(
    values: Mapping[int, float], zone: Column | str, element_type: str = "double"
) -> Column:
    """Look up a zone's value in a literal array of at most 265 numbers; null if it is missing."""
    # A single JSON literal is much faster to build than one literal per element.
    values_json = json.dumps(
        [values.get(zone_id) for zone_id in range(MAX_ZONE_ID + 1)]
    )
    return F.get(F.from_json(F.lit(values_json), f"array<{element_type}>"), zone)
