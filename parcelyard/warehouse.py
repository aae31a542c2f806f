"""Warehouse tables and the derived views that most jobs use as input."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelyard import schemas
from parcelyard.filesystem import exists
from parcelyard.functions.dates import is_on_days
from parcelyard.operators import cleaning, labels, revisions, routing, tracking
from parcelyard.profiles import ALL_MERCHANTS, Profile
from parcelyard.rules import RuleLists
from parcelyard.sources.folders import empty_dataframe, fast_file_listing


class _Table:
    """Descriptor that lazily loads ``<folder>/<name>.parquet`` with its declared schema."""

    def __init__(self, schema: str, optional: bool = False):
        self.schema = schema
        self.optional = optional

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, warehouse: Warehouse, owner: type) -> DataFrame:
        if self.name not in warehouse.tables:
            warehouse.tables[self.name] = self._open(warehouse.spark, warehouse.folder)
        return warehouse.tables[self.name]

    def _open(self, spark: SparkSession, folder: str | None) -> DataFrame:
        path = f"{folder}/{self.name}.parquet"
        if folder is None or (self.optional and not exists(spark, path)):
            return empty_dataframe(spark, self.schema)
        with fast_file_listing(spark):
            return spark.read.schema(self.schema).parquet(path)


class Warehouse:
    """The Parquet tables in ``folder``. Any table can be overridden by passing a DataFrame.

    Missing feeds, manifests, ZIP lists and aliases are treated as empty. If ``folder`` is ``None``,
    every table that is not passed in is empty.
    """

    order_lines = _Table(schemas.ORDER_LINES_SCHEMA)
    resent_lines = _Table(schemas.RESENT_LINES_SCHEMA, optional=True)
    label_tracking = _Table(schemas.LABEL_TRACKING_SCHEMA, optional=True)
    special_tracking = _Table(schemas.SPECIAL_TRACKING_SCHEMA, optional=True)
    manifests = _Table(schemas.MANIFESTS_SCHEMA, optional=True)
    sku_catalog = _Table(schemas.SKU_CATALOG_SCHEMA)
    remote_zips = _Table(schemas.ZIP_LIST_SCHEMA, optional=True)
    das_zips = _Table(schemas.ZIP_LIST_SCHEMA, optional=True)
    rule_lists = _Table(schemas.RULE_LISTS_SCHEMA)
    sku_aliases = _Table(schemas.SKU_ALIASES_SCHEMA, optional=True)
    store_aliases = _Table(schemas.STORE_ALIASES_SCHEMA, optional=True)

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        return Warehouse(self.spark, self.folder, **{**self.tables, **tables})

    def only(
        self, days: Sequence[date] | None = None, merchants: Sequence[str] | None = None
    ) -> Warehouse:
        """Filter orders, feeds and manifests by day, and orders by merchant. ``None`` means no filter."""
        tables = {}
        if days is not None:
            dated_tables = (
                "order_lines",
                "label_tracking",
                "special_tracking",
                "manifests",
            )
            date_filter = is_on_days(days)
            tables = {
                name: getattr(self, name).where(date_filter) for name in dated_tables
            }
        if merchants is not None:
            order_lines = tables.get("order_lines", self.order_lines)
            tables["order_lines"] = order_lines.where(
                col("merchant").isin(list(merchants))
            )
        return self.with_tables(**tables) if tables else self

    def corrected(self) -> Warehouse:
        """Return a warehouse with the latest revision of every sheet, usable as input to any job."""
        return self.with_tables(
            order_lines=revisions.apply_corrections(self.order_lines, self.resent_lines)
        )

    @cached_property
    def rules(self) -> RuleLists:
        return RuleLists(self.rule_lists)

    @cached_property
    def surcharge_zips(self) -> DataFrame:
        """One row per listed ZIP: ``zip5``, ``in_remote``, ``in_das`` and ``entries``."""
        return routing.merge_zip_lists(
            {"remote": self.remote_zips, "das": self.das_zips}
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The cleaned order lines."""
        return cleaning.clean_orders(self.order_lines, self.sku_aliases)

    def lines_with(self, *required_cols: str) -> DataFrame:
        """Return the cleaned lines where all ``required_cols`` are non-null.

        These rows cannot be blank, so Spark can prune other columns from the scan, notably the long notes.
        """
        non_null_rows = self.order_lines.where(cleaning.all_not_null(*required_cols))
        return cleaning.parse_cells(non_null_rows, self.sku_aliases)

    def routed_lines(
        self, profile: Profile = ALL_MERCHANTS, required_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return cleaned lines with lane, broker and carrier, dropping rows with nulls in ``required_cols``."""
        df = self.order_lines
        df = (
            df.where(cleaning.all_not_null(*required_cols))
            if required_cols
            else cleaning.drop_blank_rows(df)
        )
        lines = cleaning.parse_cells(
            df, self.sku_aliases if profile.resolves_sku_aliases else None
        )
        return routing.route_lines(
            lines, self.surcharge_zips, self.rules, profile, self.order_lines
        )

    def returned_labels(self, profile: Profile = ALL_MERCHANTS) -> DataFrame:
        """Return manifest-listed label feed rows and all special feed rows, priced and in a common schema."""
        return tracking.conform_feeds(
            self.label_tracking,
            self.special_tracking,
            self.manifests,
            self.rules,
            profile,
        )

    def live_labels(self, *columns: str) -> DataFrame:
        """Return ``tracking_number`` and the given columns for labels whose current status is purchased."""
        return labels.live_labels(self.label_tracking, *columns)
