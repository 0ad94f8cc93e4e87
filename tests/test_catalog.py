import json

import pytest

from earshot import schemas
from earshot.operators import catalog
from earshot.sources.catalog_file import read_catalog, write_catalog
from tests.odd_tables import CATALOG, keyword_hash, product
from tests.support import create_df, collect_rows, collect_values


@pytest.fixture
def companies(spark):
    return create_df(spark, schemas.CATALOG, CATALOG)


def test_reports_all_catalog_violations(companies):
    assert collect_rows(catalog.find_catalog_violations(companies)) == [
        (2, 1, "unknown_tier"),
        (3, 2, "duplicate_product"),
        (3, 3, "missing_keywords"),
        (3, 3, "missing_product_name"),
        (3, 3, "missing_tier"),
        (4, None, "missing_company_id"),
        (5, None, "missing_company_id"),
        (5, None, "missing_products"),
        (6, 0, "missing_product_name"),
        (6, 1, "missing_keywords"),
        (6, 1, "missing_tier"),
        (6, 2, "duplicate_product"),
        (7, 0, "unknown_tier"),
    ]


def test_tracking_plan_pairs_keywords_with_tier_per_listing(companies):
    phone_plan_df = catalog.build_tracking_plan(companies).filter(
        "product_id = 'zelphi_phone' AND network = 'twitter'"
    )
    assert collect_values(phone_plan_df, "keyword") == ["zelphi", "zelphi pro"]


def test_tiers_and_routes_are_configurable(companies):
    plan_df = catalog.build_tracking_plan(
        companies, {"Premium": catalog.Tier("@daily", ("twitter",))}
    )
    assert collect_rows(plan_df) == [
        ("007", "gilded", "zelphi", "twitter", keyword_hash("zelphi"), "@daily")
    ]
    raw_route = catalog.Route("{stage|live}-{keyword}", "{handler}.{product_id}")
    routes_df = catalog.stream_routes(companies, {"raw": raw_route})
    assert collect_rows(
        routes_df.filter("product_id = 'gilded'"), "in_topic", "out_topic"
    ) == [("live-zelphi", "raw.gilded")]


def test_rejects_invalid_config(companies):
    with pytest.raises(ValueError, match="myspace"):
        catalog.Tier("@hourly", ("myspace",))
    with pytest.raises(ValueError, match="region"):
        catalog.stream_routes(
            companies, {"raw": catalog.Route("{region}-{query_hash}")}
        )
    with pytest.raises(ValueError, match="either"):
        catalog.ProductRequest("ossiqen", name="pell lamp", index=0)


def test_catalog_export_is_idempotent(spark, companies, tmp_path):
    first_path = tmp_path / "first.json"
    second_path = tmp_path / "second.json"
    write_catalog(
        catalog.nest_catalog(catalog.flatten_catalog(companies)), str(first_path)
    )
    write_catalog(
        catalog.nest_catalog(
            catalog.flatten_catalog(read_catalog(spark, str(first_path)))
        ),
        str(second_path),
    )
    assert first_path.read_bytes() == second_path.read_bytes()
    assert [entry["entry_no"] for entry in json.loads(first_path.read_bytes())] == list(
        range(len(CATALOG))
    )


def test_read_catalog_numbers_entries_by_position(spark, tmp_path):
    path = tmp_path / "catalog.json"
    path.write_text(
        json.dumps(
            [
                {"company_id": "b", "products": [product("x", ["k"])]},
                {"company_id": "a"},
            ],
            indent=2,
        )
    )
    assert collect_rows(read_catalog(spark, str(path))) == [
        (0, "b", [product("x", ["k"])]),
        (1, "a", None),
    ]


# Synthetic, deliberately malformed file contents.
@pytest.mark.parametrize(
    "content", ['{"company_id": "a"}', '[{"company_id": "a"}', "[] []", "null", ""]
)
def test_read_catalog_rejects_non_array_content(spark, tmp_path, content):
    path = tmp_path / "catalog.json"
    path.write_text(content)
    with pytest.raises(ValueError, match="not a JSON array"):
        read_catalog(spark, str(path))
