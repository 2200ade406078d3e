"""One run of the warehouse over a set of feeds: bronze in, silver and gold out.

:class:`SalesWarehouse` builds every layer lazily from the bronze
DataFrames it is given.  Each gold table is computed once per object, when a
report or check first needs it, and all of them read that same snapshot.
A report on a dimension alone never touches the sales feed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import Numbered
from starloom.plans.gold import StarSchema, dim_customers, dim_products, fact_sales
from starloom.plans.silver import SILVER_BUILDERS
from starloom.schemas import SILVER_SOURCE
from starloom.session import LOAD_DATE, new_work_dir
from starloom.sources.raw import feeds_state, read_feeds


# Upper bound on rows per written fact file, so a large task writes several
# moderate files rather than one huge one.
FACT_ROWS_PER_FILE = 2_000_000


class SilverTables(Mapping):
    """The cleaned tables by name, each prepared when it is first asked for."""

    def __init__(self, bronze: dict[str, DataFrame], as_of: _dt.datetime):
        self._bronze, self._as_of, self._tables, self._lock = bronze, as_of, {}, RLock()

    def __getitem__(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._tables:
                self._tables[name] = SILVER_BUILDERS[name](self._bronze[SILVER_SOURCE[name]], self._as_of)
            return self._tables[name]

    def __iter__(self):
        return iter(SILVER_BUILDERS)

    def __len__(self) -> int:
        return len(SILVER_BUILDERS)


class SalesWarehouse:
    """Silver and gold views over one set of bronze tables."""

    def __init__(self, bronze: dict[str, DataFrame], as_of: _dt.datetime = LOAD_DATE,
                 silver: dict[str, DataFrame] | None = None, gold: StarSchema | None = None):
        self.bronze = bronze
        self.as_of = as_of
        self.silver = SilverTables(bronze, as_of) if silver is None else silver
        self._lock = RLock()
        self._gold = {} if gold is None else {
            "dim_customers": gold.dim_customers, "dim_products": gold.dim_products, "fact_sales": gold.fact_sales}

    @classmethod
    def from_feeds(cls, spark: SparkSession, source_dir: str,
                   as_of: _dt.datetime = LOAD_DATE) -> "SalesWarehouse":
        """A warehouse whose bronze layer is the raw feed tables in ``source_dir``."""
        return cls(read_feeds(spark, source_dir), as_of)

    def _built(self, name: str, build):
        """A gold table, built by the first caller that asks for it."""
        with self._lock:
            if name not in self._gold:
                self._gold[name] = build()
            return self._gold[name]

    @property
    def dim_customers(self) -> Numbered:
        s = self.silver
        return self._built("dim_customers", lambda: dim_customers(
            s["silver_customers"], s["silver_demographics"], s["silver_locations"]))

    @property
    def dim_products(self) -> Numbered:
        s = self.silver
        return self._built("dim_products", lambda: dim_products(s["silver_products"], s["silver_categories"]))

    @property
    def sales(self) -> DataFrame:
        """The fact, written as Parquet to the shared folder, so every report
        reads the same snapshot with column pruning instead of re-cleaning
        the sales feed."""
        return self._built("fact_sales", self._write_fact)

    def _write_fact(self) -> DataFrame:
        fact = fact_sales(self.silver["silver_sales"], self.dim_products, self.dim_customers)
        path = new_work_dir(fact.sparkSession, "gold-fact")
        fact.write.option("maxRecordsPerFile", FACT_ROWS_PER_FILE).parquet(path)
        return fact.sparkSession.read.parquet(path)

    @property
    def gold(self) -> StarSchema:
        """All three tables of the star schema."""
        return StarSchema(self.dim_customers, self.dim_products, self.sales)

    # Shorthands used by reports and checks.
    @property
    def customers(self) -> DataFrame:
        return self.dim_customers.df

    @property
    def products(self) -> DataFrame:
        return self.dim_products.df


_OPEN: dict[tuple, tuple[object, SalesWarehouse]] = {}


def open_warehouse(spark: SparkSession, source_dir: str,
                   as_of: _dt.datetime = LOAD_DATE) -> SalesWarehouse:
    """The warehouse over the feeds in ``source_dir``, shared within one
    Spark application so the dimensions are numbered once per run.

    When a feed's files have changed since, a new warehouse is opened.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), as_of)
    state = feeds_state(spark, source_dir)
    if key not in _OPEN or _OPEN[key][0] != state:
        _OPEN[key] = state, SalesWarehouse.from_feeds(spark, source_dir, as_of)
    return _OPEN[key][1]
