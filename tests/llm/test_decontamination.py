import random
import re
from fractions import Fraction

import pytest

from earshot.llm.decontamination import find_contamination, build_benchmark_index
from tests.llm.support import BENCHMARK_SCHEMA, documents, generate_text, words
from tests.support import create_df, collect_rows


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    } - {()}


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_matches_brute_force_near_threshold(spark, threshold):
    rng = random.Random(5)
    shared_prefix = words("stock phrase", 6)
    items = [
        shared_prefix + words(("item", size), size)
        for size in (0, 3, 8, 13, 14, 15, 30, 48, 150)
    ]
    texts = []
    for i in range(200):
        excerpt = list(rng.choice(items))
        excerpt = excerpt[: round(len(excerpt) * rng.uniform(0.6, 1.2))]
        if i % 3 == 0:
            excerpt[rng.randrange(len(excerpt))] = "edited"
        texts.append(
            " ".join([*words(("before", i), 40), *excerpt, *words(("after", i), i)])
        )
    benchmark = [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    containment = {
        (doc_id, item_id): Fraction(
            len(shingles(item) & shingles(text)), len(shingles(item))
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in benchmark
    }
    expected = [
        (*pair, float(score))
        for pair, score in containment.items()
        if score >= Fraction(str(threshold))
    ]
    assert Fraction(str(threshold)) in containment.values()
    assert (
        collect_rows(
            find_contamination(
                documents(spark, texts),
                create_df(spark, BENCHMARK_SCHEMA, benchmark),
                threshold,
            )
        )
        == expected
    )


def test_handles_edge_case_items_and_detects_leak_at_end_of_long_text(spark):
    question = "Which river, then, runs through Zürich today?"
    benchmark = [
        (1, question),
        (1, question),
        (None, "one two three four five"),
        (2, "Yes"),
        (3, None),
        (4, "?!"),
    ]
    long_text = f"{generate_text('long', 100_000)}\nWHICH river then\truns through ZÜRICH today."
    texts = [
        None,
        "",
        "?!",
        "yes.",
        "yes it is so indeed, yes",
        long_text,
        "zero one two three four five six",
    ]
    leaks = find_contamination(
        documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, benchmark)
    )
    assert collect_rows(leaks) == [(3, 2, 1.0), (5, 1, 1.0), (6, None, 1.0)]


def test_empty_benchmark_returns_no_matches(spark):
    assert find_contamination(
        documents(spark, ["some text"]), create_df(spark, BENCHMARK_SCHEMA, [])
    ).isEmpty()


def test_sketch_length_depends_on_size_partition(spark):
    benchmark = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(size, generate_text(size, size + 4)) for size in (1, 9, 16, 17, 100)],
    )
    sketch_lengths = (
        build_benchmark_index(benchmark, 0.8, 5)
        .filter("in_sketch")
        .groupBy("item_id", "partition_size")
        .count()
    )
    assert collect_rows(sketch_lengths) == [
        (1, 1, 1),
        (9, 16, 5),
        (16, 16, 5),
        (17, 32, 8),
        (100, 128, 27),
    ]


def test_sketches_exclude_instruction_shared_by_all_items(spark):
    instruction = generate_text("instruction", 30)
    benchmark = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (item_id, f"{instruction} {generate_text(item_id, 20)}")
            for item_id in range(5)
        ],
    )
    sketch_shingles = collect_rows(
        build_benchmark_index(benchmark, 0.8, 5).filter("in_sketch"), "shingle"
    )
    assert len(sketch_shingles) == 5 * 14 and not any(
        shingle in instruction for (shingle,) in sketch_shingles
    )
