"""Table names and landing locations derived from dataset paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAGING_PREFIX = "stg.stg_"


def table_name(dataset: Column) -> Column:
    """Dataset path with every '/' replaced by '_' (hyphens kept)."""
    return F.translate(dataset, "/", "_")


def staging_table(dataset: Column) -> Column:
    """``stg.stg_<table name>``, the staging table of a dataset."""
    return F.concat(F.lit(STAGING_PREFIX), table_name(dataset))


def needs_quoting(name: Column) -> Column:
    """True when a table name holds anything besides a-z, 0-9 and '_'."""
    return name.rlike("[^a-z0-9_]")


def landing_bucket(tenant: Column) -> Column:
    """``landing-<tenant>``, the bucket a tenant's snapshots land in."""
    return F.concat(F.lit("landing-"), tenant)


def landing_key(dataset: Column, day: Column) -> Column:
    """``<dataset>/<yyyyMMdd>_data.json``; one expression for writing and recording."""
    return F.concat(dataset, F.lit("/"), F.date_format(day, "yyyyMMdd"), F.lit("_data.json"))


def landing_path(tenant: Column, dataset: Column, day: Column) -> Column:
    """``landing-<tenant>/<dataset>/<yyyyMMdd>_data.json``, where a snapshot lands and what the ledger records."""
    return F.concat(landing_bucket(tenant), F.lit("/"), landing_key(dataset, day))
