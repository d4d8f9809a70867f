"""Access to the staging, modeled and cleaned layers of the football tables.

Two sources share one interface:

* :class:`FolderLayers` reads staging tables from a folder of Parquet
  datasets (``<root>/<table>.parquet``) and derives the modeled and cleaned
  layers from them lazily, as DataFrame plans;
* :class:`CatalogLayers` reads the tables the refresh jobs saved in catalog
  namespaces, so reports scan typed Parquet with pushed-down filters.

Report functions accept either, or a folder path.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from turfline.plans import clean, model
from turfline.schemas import PLAYER_TABLES, SHORT_NAMES
from turfline.sources.io import qualified, read_table

STAGING, MODELED, CLEANED = "staging", "modeled", "cleaned"


class Layers:
    """The three layers of the football tables, by staging table name."""

    spark: SparkSession

    def staging(self, name: str) -> DataFrame:
        raise NotImplementedError

    def modeled(self, name: str) -> DataFrame:
        raise NotImplementedError

    def cleaned(self, name: str) -> DataFrame:
        raise NotImplementedError


class FolderLayers(Layers):
    """Staging read from a folder; modeled and cleaned derived on the fly."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def staging(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def modeled(self, name: str) -> DataFrame:
        if name == "seasons":
            return model.model_seasons(*[self.staging(t) for t in (
                "defense_stats", "passing_stats", "receiving_stats", "rushing_stats",
                "qb_game_logs", "rb_game_logs")])
        if name == "game_scores":
            return model.model_game_scores(self.staging(name))
        if name in ("teams", "stadiums"):
            return self.staging(name)
        return model.MODELERS[name](self.staging(name))

    def cleaned(self, name: str) -> DataFrame:
        if name == "seasons":
            return clean.clean_seasons(self.modeled("seasons"))
        if name == "stadiums":
            return clean.clean_stadiums(self.modeled("stadiums"))
        return clean.CLEANERS[name](self.modeled(name))


class CatalogLayers(Layers):
    """Tables saved by the refresh jobs, one catalog namespace per layer."""

    def __init__(self, spark: SparkSession, namespaces: dict[str, str] | None = None):
        self.spark = spark
        self.namespaces = {STAGING: STAGING, MODELED: MODELED, CLEANED: CLEANED}
        self.namespaces.update(namespaces or {})

    def _table(self, layer: str, name: str) -> DataFrame:
        short = name if layer == STAGING else SHORT_NAMES.get(name, name)
        return self.spark.table(qualified(self.namespaces[layer], short))

    def staging(self, name: str) -> DataFrame:
        return self._table(STAGING, name)

    def modeled(self, name: str) -> DataFrame:
        return self._table(MODELED, name)

    def cleaned(self, name: str) -> DataFrame:
        return self._table(CLEANED, name)


def as_layers(spark: SparkSession, source: str | Layers) -> Layers:
    """A folder path becomes :class:`FolderLayers`; a :class:`Layers` is used as is."""
    return source if isinstance(source, Layers) else FolderLayers(spark, source)


def register_views(spark: SparkSession, source: str | Layers) -> list[str]:
    """Registers every available layer table as a temporary view for Spark SQL.

    Views are named ``<layer>_<table>`` (``cleaned_rushing_stats``,
    ``modeled_seasons``, ``staging_game_scores`` ...); they are plans, not
    copies, so each query over them runs the layer's plan. Tables a catalog
    does not hold yet are skipped. Returns the names registered.
    """
    layers = as_layers(spark, source)
    wanted = [(layer, table) for table in PLAYER_TABLES
              for layer in (STAGING, MODELED, CLEANED)]
    wanted += [(layer, table) for table in ("game_scores", "teams", "stadiums")
               for layer in (STAGING, MODELED)]
    wanted += [(CLEANED, "stadiums"), (MODELED, "seasons"), (CLEANED, "seasons")]
    readers = {STAGING: layers.staging, MODELED: layers.modeled, CLEANED: layers.cleaned}
    names = []
    for layer, table in wanted:
        try:
            df = readers[layer](table)
        except AnalysisException:
            continue
        df.createOrReplaceTempView(f"{layer}_{table}")
        names.append(f"{layer}_{table}")
    return sorted(names)
