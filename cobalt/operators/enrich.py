"""Lookup enrichment: attach dimension attributes to a fact table, once per role a key plays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobalt.session import bounded_broadcast

# The attribute columns of the zone lookup, copied for each role.
ZONE_ATTRIBUTES = ("Borough", "Zone", "service_zone")

# Pickup and drop-off roles of a trip: prefix of the new columns -> trip column holding the zone id.
TRIP_ROLES = {"Pickup": "PULocationID", "Dropoff": "DOLocationID"}


def enrich_roles(
    facts: DataFrame,
    lookup: DataFrame,
    lookup_key: str,
    roles: Mapping[str, str],
    attributes: Sequence[str],
    drop_keys: bool = True,
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Left-join ``lookup`` to ``facts`` once per role, adding ``<Role>_<attribute>`` columns.

    ``roles`` maps a role prefix to the fact column holding the lookup key. Facts whose key matches no
    lookup row keep NULL attributes; a key listed k times in the lookup yields k rows for that role,
    as a relational left join does. The lookup is projected to the key and the needed attributes and
    broadcast once its size is checked, so the large fact side is joined where it is read; a lookup
    too large to broadcast is joined by shuffling both sides on the key.
    """
    side = lookup.select(lookup_key, *attributes)
    side = bounded_broadcast(side, broadcast_rows)
    out = facts
    for role, fact_key in roles.items():
        key_alias = f"_{role}_key"
        renamed = side.select(
            F.col(lookup_key).alias(key_alias),
            *[F.col(a).alias(f"{role}_{a}") for a in attributes],
        )
        out = out.join(renamed, out[fact_key] == renamed[key_alias], "left").drop(key_alias)
    if drop_keys:
        out = out.drop(*roles.values())
    return out


def zone_roles(trips: DataFrame, zones: DataFrame, attributes: Sequence[str] = ZONE_ATTRIBUTES, drop_keys: bool = True) -> DataFrame:
    """Trips with pickup and drop-off zone attributes (``Pickup_Borough``, ``Dropoff_Zone`` and so on)."""
    return enrich_roles(trips, zones, "LocationID", TRIP_ROLES, attributes, drop_keys=drop_keys)
