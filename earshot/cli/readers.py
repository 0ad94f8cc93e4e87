"""Commands that query and export data."""

from pathlib import Path

from earshot.cli.commands import Call, command
from earshot.cli.parameters import parse_parameters
from earshot.operators import dashboard, requests
from earshot.operators.catalog import find_catalog_violations
from earshot.operators.cleaning import RULES
from earshot.operators.governance import Contract, conform_to_contract
from earshot.operators.media import describe_files, list_folder_contents
from earshot.plans import exports
from earshot.plans.warehouse import read_product
from earshot.queries.registry import get_all_queries
from earshot.schemas import POST_ARCHIVE, to_ddl
from earshot.sources.csv import write_csv
from earshot.sources.files import list_files

CHARTS = {
    "kpis": dashboard.engagement_kpis,
    "volume": dashboard.daily_volume,
    "platforms": dashboard.platform_share,
    "momentum": dashboard.engagement_momentum,
    "top-posts": dashboard.top_liked_posts,
    "recent-posts": dashboard.recent_posts,
    "sentiment-trend": dashboard.sentiment_trend,
    "sentiments": dashboard.sentiment_distribution,
    "sentiment-vs-engagement": dashboard.sentiment_vs_engagement,
    "platform-options": dashboard.distinct_platforms,
    "date-options": dashboard.date_bounds,
}


@command("--data", "--set --output", name=sorted(get_all_queries()))
def _query(call: Call) -> None:
    """Run a built-in query on a directory of collected tables."""
    query = get_all_queries()[call.args.name]
    call.deliver(
        query(call.spark, call.args.data, **parse_parameters(query, call.args.set))
    )


@command(
    "--archive",
    " ".join(
        ["--requests --output", *(f"--{field}" for field in requests.REQUEST_FIELDS)]
    ),
)
def _search(call: Call) -> None:
    """Output all result pages for the search request given by the options, or for each request in --requests."""
    if call.args.requests:
        requests_df = requests.read_requests(call.spark, call.args.requests)
    else:
        request = {
            field: getattr(call.args, field) for field in requests.REQUEST_FIELDS
        }
        requests_df = requests.create_requests_df(call.spark, {1: request})
    posts = call.spark.read.schema(to_ddl(POST_ARCHIVE)).parquet(call.args.archive)
    call.deliver(
        requests.serve_requests(posts, requests_df).orderBy(
            "request_no", "page_no", "place"
        )
    )


@command("--catalog", "--tiers")
def _check_catalog(call: Call) -> None:
    """Validate the catalog. If there are violations, print them and exit with an error."""
    violations = find_catalog_violations(call.catalog(), call.tiers())
    if count := violations.count():
        violations.orderBy(*violations.columns).show(count, truncate=False)
        raise SystemExit(f"The catalog has {count} problems")


@command("--lake", "--company --output --format")
def _tenants(call: Call) -> None:
    """List the companies in the warehouse, or one company's products."""
    call.deliver(
        dashboard.list_tenants(call.lake().warehouse.read(), call.args.company)
    )


@command(
    "--lake --company --product",
    "--networks --first-date --last-date --output --format",
    chart=list(CHARTS),
)
def _dashboard(call: Call) -> None:
    """Compute a dashboard chart for one product from the warehouse."""
    args = call.args
    product_df = read_product(
        call.lake().warehouse,
        args.company,
        args.product,
        args.first_date,
        args.last_date,
    )
    call.deliver(
        CHARTS[args.chart](
            dashboard.filter_platforms(
                dashboard.filter_valid_time(product_df), args.networks
            )
        )
    )


@command("--lake", "--prefix --output")
def _inventory(call: Call) -> None:
    """Recursively list the lake's files with their sizes and types."""
    call.deliver(
        describe_files(list_files(call.spark, call.args.lake, call.args.prefix))
    )


@command("--lake", "--prefix --output")
def _browse(call: Call) -> None:
    """List the immediate subdirectories and files of a lake directory, given as --prefix with a trailing slash."""
    children = list_files(
        call.spark, call.args.lake, call.args.prefix, recursive=False, with_folders=True
    )
    call.deliver(list_folder_contents(children, call.args.prefix).orderBy("place"))


@command("--lake --target", "--format")
def _export_documents(call: Call) -> None:
    """Export each trusted video's metadata and comments as JSON documents."""
    lake = call.lake()
    exports.export_videos(
        lake.trusted("youtube_videos").read(), f"{call.args.target}/videos"
    )
    exports.export_comments(
        lake.trusted("youtube_comments").read(), f"{call.args.target}/comments"
    )


@command("--trusted --target", "--format", table=list(RULES))
def _export_csv(call: Call) -> None:
    """Export a trusted table as CSV."""
    write_csv(call.trusted().read(), call.args.target)


@command("--contract --source", "--output --format")
def _conform(call: Call) -> None:
    """Conform the table in --source to a governance contract."""
    contract = Contract.from_yaml(Path(call.args.contract).read_text())
    call.deliver(
        conform_to_contract(call.table(call.args.source, None).read(), contract)
    )
