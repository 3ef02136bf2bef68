"""Queries backed by models trained on the input tables and evaluated on held-out rows."""

from pyspark.sql import DataFrame, SparkSession
from flawtrail.learning import products, suggestions
from flawtrail.sources.tables import read_table, read_tables
from flawtrail.storage import create_scratch_folder


def suggest_module_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three CVEs for each current module based on its name and description."""
    return suggestions.suggest_cves(
        *read_tables(spark, data_dir, "commits", "module_catalogs")
    )


def affected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each ID's affected product and version from commit messages, exploit headers and module descriptions."""
    return products.infer_affected_products(
        products.extract_passages(
            *read_tables(spark, data_dir, "commits", "module_catalogs")
        )
    )
