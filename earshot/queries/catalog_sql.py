"""DuckDB reference SQL for the catalog queries."""

from earshot.queries.common_sql import blank, slugify

_LISTINGS = f"""
    SELECT entry_no, {slugify("company_id")} AS company_id, (place - 1)::INT AS product_index,
           {slugify("p.product_name")} AS product_id, p.tracking_tier, p.product_keywords
    FROM companies LEFT JOIN (
        SELECT entry_no, unnest(products) AS p, generate_subscripts(products, 1) AS place FROM companies
    ) USING (entry_no)"""

CATALOG_KEYWORDS = f"""
    WITH listings AS ({_LISTINGS})
    SELECT listings.* EXCLUDE (product_keywords), (place - 1)::INT AS keyword_index, lower(k) AS keyword,
           sha256(lower(k))[:8] AS query_hash
    FROM listings LEFT JOIN (
        SELECT entry_no, product_index, unnest(product_keywords) AS k, generate_subscripts(product_keywords, 1) AS place
        FROM listings
    ) USING (entry_no, product_index)"""

LISTED_PRODUCTS = f"""
    SELECT DISTINCT company_id, product_id FROM ({_LISTINGS}) WHERE company_id <> '' AND product_id <> ''"""

LISTED_KEYWORDS = f"SELECT * FROM ({CATALOG_KEYWORDS}) WHERE company_id <> '' AND product_id <> '' AND keyword <> ''"

CATALOG_VIOLATIONS = f"""
    WITH items AS (SELECT * FROM ({_LISTINGS}) WHERE product_index IS NOT NULL)
    SELECT entry_no, NULL::INT AS product_index, 'missing_company_id' AS problem
    FROM companies WHERE {blank("company_id")}
    UNION ALL SELECT entry_no, NULL, 'missing_products' FROM companies WHERE products IS NULL
    UNION ALL SELECT entry_no, product_index, 'missing_product_name' FROM items WHERE {blank("product_id")}
    UNION ALL SELECT entry_no, product_index, 'missing_keywords' FROM items WHERE product_keywords IS NULL
    UNION ALL SELECT entry_no, product_index, 'missing_tier' FROM items WHERE tracking_tier IS NULL
    UNION ALL SELECT entry_no, product_index, 'unknown_tier' FROM items
              WHERE tracking_tier NOT IN ('basic', 'standard', 'premium')
    UNION ALL SELECT entry_no, product_index, 'duplicate_product' FROM items later
              WHERE product_id <> '' AND EXISTS (
                  FROM items earlier WHERE earlier.entry_no = later.entry_no AND earlier.product_id = later.product_id
                                       AND earlier.product_index < later.product_index)"""

CATALOG_EXPORT = f"""
    SELECT entry_no, {slugify("company_id")} AS company_id,
           [struct_pack(product_name := {slugify("p.product_name")},
                        product_keywords := [lower(k) FOR k IN coalesce(p.product_keywords, [])],
                        tracking_tier := p.tracking_tier) FOR p IN coalesce(products, [])] AS products
    FROM companies"""

CATALOG_LOOKUP = f"""
    SELECT request_no, entry_no, product_index, company_id, product_id, company_id || '_' || product_id AS use_case_id
    FROM ({_LISTINGS}) JOIN (
        VALUES (1, 'Quorvane Labs', ' ZELPHI buds', NULL), (2, 'quorvane_labs', NULL, 2),
               (3, 'Tarnwyck', 'Rival Watch', NULL), (4, 'ossiqen', 'pell lamp', NULL), (5, 'ossiqen', NULL, 9)
    ) requests(request_no, company, wanted_name, wanted_index) ON company_id = {slugify("company")}
    WHERE product_id <> '' AND (product_id = {slugify("wanted_name")} OR product_index = wanted_index)"""

TRACKING_PLAN = f"""
    SELECT DISTINCT company_id, product_id, keyword, network, query_hash, '@hourly' AS schedule
    FROM ({LISTED_KEYWORDS}) JOIN (
        VALUES ('basic', 'bluesky'), ('basic', 'youtube'), ('standard', 'bluesky'), ('standard', 'youtube'),
               ('premium', 'bluesky'), ('premium', 'youtube'), ('premium', 'twitter')
    ) tiers(tracking_tier, network) USING (tracking_tier)"""

STREAM_ROUTES = f"""
    SELECT DISTINCT company_id, product_id, keyword, handler, query_hash,
           split_part(handler, '-', 1) || '-' || query_hash AS in_topic,
           concat_ws('-', company_id, product_id, 'posts') AS out_topic,
           concat_ws('-', company_id, product_id, query_hash, handler) AS route_id
    FROM (SELECT *, unnest(['bluesky-posts', 'youtube-videos']) AS handler FROM ({LISTED_KEYWORDS}))"""

STREAM_SUBSCRIPTIONS = f"""
    SELECT DISTINCT company_id, keyword, producer, producer || '-' || query_hash AS topic
    FROM (SELECT *, unnest(['bluesky', 'youtube']) AS producer FROM ({LISTED_KEYWORDS}))"""
