"""Queries on the tracking catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import catalog
from earshot.operators.catalog import ProductRequest
from earshot.queries.inputs import QueryInputs
from earshot.sources.catalog_file import read_catalog, write_catalog
from earshot.sources.scratch import new_folder

REQUESTS = {
    1: ProductRequest("Quorvane Labs", name=" ZELPHI buds"),
    2: ProductRequest("quorvane_labs", index=2),
    3: ProductRequest("Tarnwyck", name="Rival Watch"),
    4: ProductRequest("ossiqen", name="pell lamp"),
    5: ProductRequest("ossiqen", index=9),
}


def catalog_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog to one row per company, product and keyword, in catalog order."""
    return catalog.flatten_catalog(QueryInputs(spark, data_dir).catalog())


def catalog_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every missing field, unknown tier and duplicate product in the catalog."""
    return catalog.find_catalog_violations(QueryInputs(spark, data_dir).catalog())


def catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized catalog to a JSON file and read it back."""
    path = f"{new_folder(spark, 'catalog').path}/catalog.json"
    write_catalog(catalog.nest_catalog(catalog_keywords(spark, data_dir)), path)
    return read_catalog(spark, path)


def catalog_lookup(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[int, ProductRequest] = REQUESTS,
) -> DataFrame:
    """Look up products by name or index, and return them with their use-case IDs."""
    return catalog.find_products(QueryInputs(spark, data_dir).catalog(), requests)


def tracking_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keywords and networks allowed by each product's tier."""
    return QueryInputs(spark, data_dir).plan()


def stream_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes from keyword topics to product topics."""
    return catalog.stream_routes(QueryInputs(spark, data_dir).catalog())


def stream_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream subscriptions that each company needs, with their topics."""
    return catalog.get_stream_subscriptions(QueryInputs(spark, data_dir).catalog())
