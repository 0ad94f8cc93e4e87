"""Operators for the tracking catalog of companies, their products, and each product's keywords and tier."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from earshot.functions.templates import render_template
from earshot.functions.text import is_blank, is_filled, query_hash, slugify
from earshot.operators.frames import tag_matches
from earshot.operators.schedules import validate_schedule
from earshot.schemas import PRODUCT_KEY

NETWORKS = ("bluesky", "twitter", "youtube")


def validate_networks(networks: Iterable[str]) -> None:
    """Raise ``ValueError`` if any network is unsupported."""
    unknown = sorted(set(networks) - set(NETWORKS))
    if unknown:
        raise ValueError(f"Unknown networks {unknown}; choose from {NETWORKS}")


@dataclass(frozen=True)
class Tier:
    """The collection schedule and source networks for a product's posts."""

    schedule: str
    networks: Sequence[str]

    def __post_init__(self) -> None:
        validate_schedule(self.schedule)
        validate_networks(self.networks)


@dataclass(frozen=True)
class Route:
    """Templates for a stream handler's input and output topics."""

    in_topic: str
    out_topic: str = "{company_id}-{product_id}-posts"


@dataclass(frozen=True)
class ProductRequest:
    """A product lookup by company and either product name or index."""

    company: str
    name: str | None = None
    index: int | None = None

    def __post_init__(self) -> None:
        if (self.name is None) == (self.index is None):
            raise ValueError("Give either a product's name or its index")


TIERS = {
    "basic": Tier("@hourly", ("bluesky", "youtube")),
    "standard": Tier("@hourly", ("bluesky", "youtube")),
    "premium": Tier("@hourly", ("bluesky", "youtube", "twitter")),
}
ROUTES = {
    "bluesky-posts": Route("bluesky-{query_hash}"),
    "youtube-videos": Route("youtube-{query_hash}"),
}
ROUTE_ID = "{company_id}-{product_id}-{query_hash}-{handler}"
PRODUCERS = ("bluesky", "youtube")


def _explode_products(catalog: DataFrame) -> DataFrame:
    """Return one row per entry and product. An entry without products yields one row with null product fields."""
    products = catalog.select(
        "entry_no",
        "company_id",
        posexplode_outer("products").alias("product_index", "item"),
    )
    return products.select(
        "entry_no",
        slugify("company_id").alias("company_id"),
        "product_index",
        slugify("item.product_name").alias("product_id"),
        "item.tracking_tier",
        "item.product_keywords",
    )


def _has_product_key() -> Column:
    return is_filled("company_id") & is_filled("product_id")


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """Return one row per entry, product and keyword, with their indexes. No rows are filtered or deduplicated."""
    keywords = _explode_products(catalog).select(
        "*", posexplode_outer("product_keywords").alias("keyword_index", "keyword")
    )
    normalized = keywords.drop("product_keywords").withColumn(
        "keyword", lower("keyword")
    )
    return normalized.withColumn("query_hash", query_hash("keyword"))


def nest_catalog(flat_catalog: DataFrame) -> DataFrame:
    """Rebuild the company entries from the output of :func:`flatten_catalog`, in their original order."""

    def collect_ordered(index_col: str, value: Column) -> Column:
        indexed_values = collect_list(
            when(col(index_col).isNotNull(), struct(index_col, value.alias("value")))
        )
        return sort_array(indexed_values)["value"]

    products = flat_catalog.groupBy(
        "entry_no", "company_id", "product_index", "product_id", "tracking_tier"
    ).agg(collect_ordered("keyword_index", col("keyword")).alias("product_keywords"))
    product = struct(
        col("product_id").alias("product_name"), "product_keywords", "tracking_tier"
    )
    return products.groupBy("entry_no", "company_id").agg(
        collect_ordered("product_index", product).alias("products")
    )


def get_valid_products(catalog: DataFrame) -> DataFrame:
    """Return the distinct products that have both a company and a name, regardless of tier or keywords."""
    return (
        _explode_products(catalog)
        .filter(_has_product_key())
        .select(*PRODUCT_KEY)
        .distinct()
    )


def get_valid_keywords(catalog: DataFrame) -> DataFrame:
    """Return the rows of :func:`flatten_catalog` with a valid product key and keyword. Duplicates are kept."""
    return flatten_catalog(catalog).filter(_has_product_key() & is_filled("keyword"))


def get_tracked_keywords(catalog: DataFrame) -> DataFrame:
    """Return the distinct keywords across all valid products."""
    return get_valid_keywords(catalog).select("keyword").distinct()


def build_tracking_plan(
    catalog: DataFrame, tiers: Mapping[str, Tier] = TIERS
) -> DataFrame:
    """Return the keywords and networks to track for each product.

    Each listing of a product uses its own tier. Listings with an unknown tier produce no rows.
    """
    tier_networks = [
        struct(
            lit(name).alias("tier"),
            lit(network).alias("network"),
            lit(tier.schedule).alias("schedule"),
        )
        for name, tier in tiers.items()
        for network in tier.networks
    ]
    candidates = get_valid_keywords(catalog).select("*", inline(array(*tier_networks)))
    matched = candidates.filter(col("tier") == col("tracking_tier"))
    return matched.select(
        *PRODUCT_KEY, "keyword", "network", "query_hash", "schedule"
    ).distinct()


def stream_routes(
    catalog: DataFrame, routes: Mapping[str, Route] = ROUTES
) -> DataFrame:
    """Return the input and output topics for each product, keyword and handler, regardless of tier."""
    template_columns = {
        name: col(name) for name in (*PRODUCT_KEY, "keyword", "query_hash")
    }

    def render_route(handler: str, route: Route) -> Column:
        templates = {
            "in_topic": route.in_topic,
            "out_topic": route.out_topic,
            "route_id": ROUTE_ID,
        }
        rendered = [
            render_template(template, handler=lit(handler), **template_columns).alias(
                key
            )
            for key, template in templates.items()
        ]
        return struct(lit(handler).alias("handler"), "query_hash", *rendered)

    keywords = get_valid_keywords(catalog).select(*template_columns).distinct()
    return keywords.select(
        *PRODUCT_KEY,
        "keyword",
        inline(array(*(render_route(*route) for route in routes.items()))),
    )


def get_stream_subscriptions(
    catalog: DataFrame, producers: Iterable[str] = PRODUCERS
) -> DataFrame:
    """Return one stream subscription per company, keyword and producer, with its output topic."""
    keywords = get_valid_keywords(catalog).select("company_id", "keyword").distinct()
    subscriptions = keywords.withColumn("producer", explode(lit(list(producers))))
    return subscriptions.withColumn(
        "topic", concat_ws("-", "producer", query_hash("keyword"))
    )


def find_products(
    catalog: DataFrame, requests: Mapping[int, ProductRequest]
) -> DataFrame:
    """Return the products matching each numbered request, with their use case IDs. Names are compared as slugs."""

    def matches_request(request: ProductRequest) -> Column:
        company_matches = col("company_id") == slugify(lit(request.company))
        if request.name is None:
            return company_matches & (col("product_index") == request.index)
        return company_matches & (col("product_id") == slugify(lit(request.name)))

    named_products = _explode_products(catalog).filter(is_filled("product_id"))
    matched = tag_matches(
        named_products,
        "request_no",
        {
            request_no: matches_request(request)
            for request_no, request in requests.items()
        },
    )
    use_case_id = concat_ws("_", *PRODUCT_KEY)
    return matched.select(
        "request_no",
        "entry_no",
        "product_index",
        *PRODUCT_KEY,
        use_case_id.alias("use_case_id"),
    )


def find_catalog_violations(
    catalog: DataFrame, tiers: Mapping[str, Tier] = TIERS
) -> DataFrame:
    """Report all missing fields, unknown tiers and duplicate products together, so they can be fixed in one edit."""
    entry_checks = {
        "missing_company_id": is_blank("company_id"),
        "missing_products": col("products").isNull(),
    }
    product_checks = {
        "missing_product_name": ~is_filled("product_id"),
        "missing_keywords": col("product_keywords").isNull(),
        "missing_tier": col("tracking_tier").isNull(),
        "unknown_tier": ~col("tracking_tier").isin(*tiers),
        "duplicate_product": is_filled("product_id")
        & (col("product_index") > col("first_index")),
    }
    first_index = F.min("product_index").over(
        Window.partitionBy("entry_no", "product_id")
    )
    products = (
        _explode_products(catalog)
        .filter(col("product_index").isNotNull())
        .withColumn("first_index", first_index)
    )
    entries = catalog.withColumn("product_index", lit(None).cast("int"))

    output_columns = ("entry_no", "product_index", "problem")
    entry_violations = tag_matches(entries, "problem", entry_checks).select(
        *output_columns
    )
    return entry_violations.union(
        tag_matches(products, "problem", product_checks).select(*output_columns)
    )
