"""The daily table refresh: bronze, then silver, audit and gold rebuilt from all of bronze."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from churnwise import schema
from churnwise.contract import ColumnContract
from churnwise.plans.layers import publish_bronze_batch, publish_layers
from churnwise.sources.tables import TableStore


def daily_refresh_from_table(store: TableStore, bronze: DataFrame, contract: ColumnContract,
                             at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Refresh all four tables when bronze arrives as one batch table.

    The streaming form, which appends only files not loaded before, is
    :func:`churnwise.streaming.refresh.daily_refresh`.
    """
    tables = {schema.BRONZE_TABLE: publish_bronze_batch(store, bronze)}
    tables.update(publish_layers(store, tables[schema.BRONZE_TABLE], contract, at))
    return tables
