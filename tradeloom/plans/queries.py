"""Query wrappers for the jobs. Each runs on a working copy of an input table directory and reports its results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradeloom.defaults import RUN_DATE
from tradeloom.quality.marts import compute_control_totals
from tradeloom.session import materialize
from tradeloom.sources.database import Database, resolve_database
from tradeloom.sources.landing import LandingZone
from tradeloom.sources.tables import read_table
from tradeloom.storage.audit import Run
from tradeloom.storage.warehouse import (
    FX_DAILY,
    PRODUCT_DICT_RAW,
    RAW_TABLES,
    TRADE_RAW,
    Warehouse,
)

_ATTEMPT_COLUMNS = [
    "source_name",
    "attempt",
    "etl_date",
    "records_loaded",
    "status",
    "message",
    "runtime_seconds",
]
