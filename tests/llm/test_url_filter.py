import random
import re

import pytest
from pyspark.sql.functions import lit

from earshot.llm.url_filter import apply_url_rules
from tests.support import get_executed_plan, create_df, sort_rows, collect_rows

PAGES_SCHEMA = {"page_id": "bigint", "url": "string"}
RULES_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}


def test_example_urls_match_expected_rules(spark):
    rules = [
        ("NET", "/", "block"),
        ("example.net", "/en/", "allow"),
        (None, "/", "block"),
        ("com", "/", "maybe"),
    ]
    expected = {
        "https://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://x.net/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://É.com/a\nb": ("É.com", "/a\nb", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"x://{'a.' * 50_000}net{'/b' * 50_000}": (
            f"{'a.' * 50_000}net",
            "/b" * 50_000,
            "net/",
            "block",
        ),
    }
    rows = [
        *enumerate(expected),
        (None, "http://example.net/EN/"),
        (None, "http://example.net/EN/"),
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["host", "page", "verdict", "_salt"], lit("extra"))
    )
    verdicts_df = apply_url_rules(pages_df, create_df(spark, RULES_SCHEMA, rules))
    assert collect_rows(verdicts_df) == sort_rows(
        (page_id, *expected[url]) for page_id, url in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(verdicts_df)
    )


def test_bare_hosts_normalizes_hosts_before_matching(spark):
    # The usernames and password are dummy test values.
    expected = {
        "https://Example.NET:443/x": ("example.net", "/x", "net/", "block"),
        "http://a.org:p@ss@example.net.:/x": ("example.net", "/x", "net/", "block"),
        "http://example.net?q": ("example.net", "/", "net/", "block"),
        "http://example.net@a.org/b@c.net/": ("a.org", "/b@c.net/", None, "allow"),
        "http://[::1]:8080": ("[::1]", "/", "[::1]", "block"),
        "http://[::1]/": ("[::1]", "/", "[::1]", "block"),
        None: ("", "", None, "allow"),
    }
    rules_df = create_df(
        spark, RULES_SCHEMA, [("net", "/", "block"), ("[::1]", None, "block")]
    )
    verdicts_df = apply_url_rules(
        create_df(spark, PAGES_SCHEMA, list(enumerate(expected))),
        rules_df,
        bare_hosts=True,
    )
    assert collect_rows(verdicts_df) == [
        (page_id, *row) for page_id, row in enumerate(expected.values())
    ]


@pytest.mark.parametrize(
    "prefix_bytes", [4, 0], ids=["short prefixes", "all prefixes collide"]
)
def test_verdicts_match_brute_force(spark, prefix_bytes):
    rng = random.Random(6)

    def generate_host(min_labels: int) -> str:
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(min_labels, 3)))

    def generate_path() -> str:
        return ("/" + "".join(rng.choices("/xy", k=4)))[: rng.randint(0, 5)]

    rules = [
        (generate_host(1), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    rules.append(("", "/x", "allow"))
    urls = [(generate_host(0), generate_path()) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                verdict == "block",
                host_suffix + path_prefix,
                verdict,
            )
            for host_suffix, path_prefix, verdict in rules
            if (not host_suffix or f".{host}".endswith(f".{host_suffix}"))
            and path.startswith(path_prefix)
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(None, "block"))[-2:])
        )
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
    )
    assert (
        collect_rows(
            apply_url_rules(
                pages_df, create_df(spark, RULES_SCHEMA, rules), "block", prefix_bytes
            )
        )
        == expected
    )


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [(1, "http://a/")])
    rules_df = create_df(spark, RULES_SCHEMA, [("a", None, "block")])
    assert collect_rows(apply_url_rules(pages_df, rules_df.limit(0))) == [
        (1, "a", "/", None, "allow")
    ]
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
