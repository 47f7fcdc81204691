"""Find financially similar companies using nearest-neighbour search and clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from bilanlake.analytics.benchmarks import MAIN_RATIOS, filter_finite_main_ratios
from bilanlake.analytics.grains import get_latest_per_company
from bilanlake.operators.clustering import segment_points
from bilanlake.operators.neighbours import nearest_neighbours
from bilanlake.operators.ranking import with_ranks
from bilanlake.plans.mart import ratios_mart_at
from bilanlake.plans.snapshots import latest_inputs
from bilanlake.schemas import SECTOR, SIREN


def financial_profiles(mart: DataFrame) -> DataFrame:
    """Build each company's ``position`` vector from the percentile ranks of its main ratios.

    A rank is the fraction of companies with a smaller value. Ranking puts the five ratios on the
    same scale and limits the effect of outliers. Ratios come from the latest statement, and a
    company is excluded if any of them is not finite.
    """
    latest_df = filter_finite_main_ratios(get_latest_per_company(mart)).select(
        SIREN, SECTOR, *MAIN_RATIOS
    )
    position = array(
        *(expr(f"{name}_rank.below / {name}_rank.total") for name in MAIN_RATIOS)
    )
    return with_ranks(latest_df, MAIN_RATIOS, groups=[], row_key=[SIREN]).select(
        SIREN, SECTOR, position.alias("position")
    )


def find_peers(mart: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each company's exact nearest neighbours within its sector."""
    points = financial_profiles(mart).withColumnsRenamed(
        {SIREN: "key", SECTOR: "group"}
    )
    return nearest_neighbours(points, len(MAIN_RATIOS), num_peers).selectExpr(
        f"key AS {SIREN}",
        "rank AS peer_rank",
        f"group AS {SECTOR}",
        "neighbour AS peer_siren",
        "distance",
    )


def segment_companies(mart: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each company's cluster and its distance to the cluster centroid."""
    profiles = financial_profiles(mart).drop(SECTOR)
    return segment_points(profiles, len(MAIN_RATIOS), num_clusters).select(
        SIREN, "segment", "distance"
    )


def similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five closest financial peers of every company in the latest mart."""
    return find_peers(ratios_mart_at(*latest_inputs(spark, data_dir)))


def cluster_financial_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the latest mart's companies into six segments by margins, debt and liquidity."""
    return segment_companies(ratios_mart_at(*latest_inputs(spark, data_dir)))
