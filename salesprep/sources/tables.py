"""Reading the order feeds, return claims and quota sheet.

The tables arrive either as Parquet files in one folder (``<name>.parquet``)
or as tables in the session's catalog. Both readers are lazy: Catalyst prunes
the columns a query does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The four regional order feeds, in the order the jobs union them.
FEEDS = ("orders_central", "orders_west", "orders_east", "orders_south")
CLAIMS = "return_claims"
QUOTA = "region_quota"
SOURCE_TABLES = FEEDS + (CLAIMS, QUOTA)

# Column names and types of each source as delivered, for readers that must
# not infer types (CSV files, workbooks, streams of files).
SOURCE_SCHEMAS = {
    "orders_central": (
        "row_id bigint, order_id string, order_year int, order_month int, order_day int, "
        "ship_year int, ship_month int, ship_day int, product_id string, product string, "
        "state string, region string, sales string, quantity int, discounts double, profit double"
    ),
    "orders_west": (
        "row_id bigint, order_id string, product_id string, region string, state string, "
        "product_name string, sales double, quantity int, discount double, profit double, "
        "order_date date, ship_date date"
    ),
    "orders_east": (
        "row_id bigint, order_id string, product_id string, region string, state string, "
        "product_name string, sales string, quantity string, discount string, profit string, "
        "order_date string, ship_date string"
    ),
    "orders_south": (
        "row_id bigint, ship_date date, order_date date, profit double, discount double, "
        "quantity int, sales double, product_name string, state string, region string, "
        "product_id string, order_id string"
    ),
    "return_claims": (
        "claim_id bigint, order_id string, product_id string, return_reason string, "
        "notes string, reported_at timestamp"
    ),
    "region_quota": (
        "region string, y2014 bigint, y2015 bigint, y2016 bigint, y2017 bigint, y2018 bigint"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of files).

    Known sources are read with their declared schema, which skips reading
    file footers on the driver to infer it and ignores extra columns.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if name == CLAIMS:
        return typed_claims(spark.read.parquet(path))
    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(path)


def typed_claims(claims: DataFrame) -> DataFrame:
    """Return claims with report times as timestamps of the session's time zone.

    Offices store the wall-clock time without a zone, so its date must not
    change with the zone of the session that reads it.
    """
    return claims.withColumn("reported_at", F.col("reported_at").cast("timestamp"))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its (possibly qualified) name."""
    return spark.table(name)


class Sources:
    """The six inputs of the order jobs as lazy DataFrames.

    Built from a folder or the catalog, each input is only opened when a
    query first uses it, so a query touching two tables lists and reads the
    footers of two tables, not six.
    """

    def __init__(
        self,
        central: DataFrame | None = None,
        west: DataFrame | None = None,
        east: DataFrame | None = None,
        south: DataFrame | None = None,
        claims: DataFrame | None = None,
        quota: DataFrame | None = None,
        loader: Callable[[str], DataFrame] | None = None,
    ):
        self._frames = dict(zip(SOURCE_TABLES, (central, west, east, south, claims, quota)))
        self._loader = loader

    def get(self, name: str) -> DataFrame:
        """The DataFrame of source ``name`` (``orders_central`` ...)."""
        df = self._frames.get(name)
        if df is None:
            if self._loader is None:
                raise ValueError(f"source {name} is not available")
            df = self._frames[name] = self._loader(name)
        return df

    central = property(lambda self: self.get("orders_central"))
    west = property(lambda self: self.get("orders_west"))
    east = property(lambda self: self.get("orders_east"))
    south = property(lambda self: self.get("orders_south"))
    claims = property(lambda self: self.get(CLAIMS))
    quota = property(lambda self: self.get(QUOTA))

    def feeds(self) -> dict[str, DataFrame]:
        """Feed table name to its raw DataFrame."""
        return {name: self.get(name) for name in FEEDS}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Read the tables from Parquet files in ``folder`` as they are needed."""
        return cls(loader=lambda name: read_table(spark, folder, name))

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: dict[str, str] | None = None) -> Sources:
        """Read the tables from the catalog as they are needed.

        ``names`` maps a source name (``orders_central`` ...) to its table
        name; unlisted sources are read under their own name.
        """
        names = names or {}

        def load(name: str) -> DataFrame:
            table = scan_table(spark, names.get(name, name))
            return typed_claims(table) if name == CLAIMS else table

        return cls(loader=load)
