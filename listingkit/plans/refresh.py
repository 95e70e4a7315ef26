"""The whole flow, pages to gold, in one run."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from listingkit.functions.geo import check_centre
from listingkit.operators.clean import build_silver
from listingkit.operators.radius import within_radius
from listingkit.plans.bronze import pages_to_bronze
from listingkit.plans.gold import GoldPaths, gold_from_silver, _fixed_now
from listingkit.sources.layers import check_targets, read_bronze, read_silver, write_layer
from listingkit.sources.pages import split_page_status
from listingkit.schemas import DEFAULT_RADIUS_KM


@dataclass(frozen=True)
class LayerPaths:
    """Where every layer of one refresh is stored."""

    bronze: str
    failed_pages: str
    silver: str
    gold: GoldPaths

    @classmethod
    def under(cls, root: str) -> "LayerPaths":
        root = root.rstrip("/")
        return cls(f"{root}/bronze", f"{root}/failed_pages", f"{root}/silver", GoldPaths.under(root))


def refresh_layers(
    spark: SparkSession,
    pages: DataFrame,
    paths: LayerPaths,
    lat: float,
    lon: float,
    radius_km: float = DEFAULT_RADIUS_KM,
    ingest_date=None,
    now=None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Pages -> bronze -> silver -> gold, each layer stored and read back.

    Every layer is read back from storage before the next is built, so the
    HTML is parsed once and each later step starts from a short lineage.
    Returns the one-row radius average over the stored silver.
    """
    check_centre(lat, lon)
    check_targets(spark, [paths.bronze, paths.failed_pages, paths.silver, *astuple(paths.gold)], mode)
    stamp = now if now is not None else _fixed_now(pages)
    write_layer(pages_to_bronze(pages, ingest_date), paths.bronze, mode)
    _, failed = split_page_status(pages)
    write_layer(failed, paths.failed_pages, mode)
    bronze = read_bronze(spark, paths.bronze)
    write_layer(build_silver(bronze, stamp), paths.silver, mode)
    return gold_from_silver(read_silver(spark, paths.silver), paths.gold, stamp, mode, within_radius(lat, lon, radius_km))
