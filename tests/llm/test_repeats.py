import random
import re
from itertools import takewhile

from pyspark.sql.functions import col, element_at, lit, xxhash64

from earshot.llm.repeats import PARAGRAPH_END, UnitConfig, remove_duplicate_spans
from tests.llm.support import documents, generate_text, words
from tests.support import get_executed_plan, collect_rows


def find_matching_range(
    text: str, offset: int, source: str, source_offset: int, is_start: bool, reach: int
) -> range:
    """Return the character range in `text` that extends a match with `source` outward from `offset`, word by word."""

    def get_adjacent_words(full_text: str, boundary: int) -> list[re.Match]:
        matches = [
            word
            for word in re.finditer(r"\S+", full_text)
            if (word.start() < boundary) == is_start
        ]
        return (matches[::-1] if is_start else matches)[:reach]

    pairs = zip(
        get_adjacent_words(text, offset), get_adjacent_words(source, source_offset)
    )
    bounds = [
        offset,
        *(
            position
            for word, _ in takewhile(lambda pair: pair[0][0] == pair[1][0], pairs)
            for position in word.span()
        ),
    ]
    return range(min(bounds), max(bounds))


def remove_repeats_brute_force(texts: list[str], unit_config: UnitConfig) -> list[str]:
    first_occurrences, cleaned_texts = {}, []
    for text in texts:
        removed_positions, run_positions, boundaries = set(), set(), []
        for digest, start, end, is_run in sorted(
            unit_config.of(text), key=lambda unit: unit[1]
        ):
            if digest in first_occurrences:
                source, source_start, source_end = first_occurrences[digest]
                (run_positions if is_run else removed_positions).update(
                    range(start, end)
                )
                boundaries += [
                    (start, source, source_start, True),
                    (end, source, source_end, False),
                ] * is_run
            first_occurrences.setdefault(digest, (text, start, end))
        for offset, source, source_offset, is_start in boundaries:
            if offset - is_start not in run_positions:
                removed_positions.update(
                    find_matching_range(
                        text, offset, source, source_offset, is_start, unit_config.reach
                    )
                )
        removed_positions |= run_positions
        cleaned_texts.append(
            "".join(
                char
                for position, char in enumerate(text)
                if position not in removed_positions
            )
        )
    return cleaned_texts


def test_removes_duplicate_lines_and_records_offsets(spark):
    texts = {
        5: "😀 intro\nALL  rights\treserved\r\nOk then\nown line here\nown line here",
        2: "Ok then\nall rights reserved",
        7: None,
        8: "",
    }
    assert collect_rows(
        remove_duplicate_spans(documents(spark, texts)),
        "doc_id",
        "text",
        "removed.start",
        "removed.end",
    ) == [
        (2, texts[2], [], []),
        (5, "😀 intro\nOk then\nown line here\n", [8, 52], [30, 65]),
        (7, "", [], []),
        (8, "", [], []),
    ]


def test_rank_takes_precedence_over_doc_id(spark):
    rank = element_at(lit([None, 2.0, 1.0, 1.0]), col("doc_id").cast("int") + 1)
    cleaned_df = remove_duplicate_spans(
        documents(spark, ["one shared line"] * 4), rank=rank
    )
    assert collect_rows(cleaned_df, "doc_id", "removed_chars") == [
        (0, 15),
        (1, 15),
        (2, 0),
        (3, 15),
    ]


def test_paragraph_mode_matches_only_whole_paragraphs(spark):
    texts = ["a b c\nd e f\n\ng h i", "a b c\nx y z\n \n\ng h\ni"]
    cleaned_df = remove_duplicate_spans(
        documents(spark, texts), UnitConfig(PARAGRAPH_END, passage_words=None)
    )
    assert collect_rows(cleaned_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "a b c\nx y z\n \n\n"),
    ]


def test_fully_removes_inline_passage_from_all_but_first_document(spark):
    passages = [generate_text(("passage", n), 50 + n) for n in range(20)]
    texts = [
        f"{generate_text(('before', n), n)} {passages[n % 20]} {generate_text(('after', n), 70)}"
        for n in range(60)
    ]
    texts += [
        f"{generate_text(('clean', n), 80)} {generate_text('short quote', 31)}"
        for n in range(10)
    ]
    for doc_id, text, removed_spans, _, passage_chars in collect_rows(
        remove_duplicate_spans(documents(spark, texts))
    ):
        if 20 <= doc_id < 60:
            [removed_text] = [
                texts[doc_id][span["start"] : span["end"]] for span in removed_spans
            ]
            assert removed_text == passages[doc_id % 20] and passage_chars == len(
                removed_text
            )
        else:
            assert text == texts[doc_id]


def test_fully_removes_frequent_passage_ignoring_case_and_whitespace(spark):
    passage = generate_text("common", 55)
    variants = [passage, passage.upper(), passage.replace(" ", "\t\u3000")]
    texts = [f"😀{n} {variants[n % 3]} {n}" for n in range(600)] + [
        passage,
        f"{passage} {passage}",
    ]
    cleaned_df = remove_duplicate_spans(
        documents(spark, texts), UnitConfig(min_words=1000)
    )
    expected = [texts[0], *(f"😀{n}  {n}" for n in range(1, 600)), "", " "]
    assert collect_rows(cleaned_df, "doc_id", "text") == list(enumerate(expected))


def test_text_column_is_shuffled_once(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents(
        spark, [f"{n} {generate_text('shared', 60)} {n}" for n in range(9)]
    ).write.parquet(f"{tmp_path}/docs")
    plan = get_executed_plan(
        remove_duplicate_spans(spark.read.parquet(f"{tmp_path}/docs"))
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", plan)) == 1


def test_self_repeating_text_keeps_prefix(spark):
    [(text,)] = collect_rows(
        remove_duplicate_spans(documents(spark, ["spam " * 50_000])), "text"
    )
    assert text.startswith("spam " * 32) and len(text.split()) < 100


def test_matches_brute_force_regardless_of_row_order(spark):
    rng = random.Random(4)
    parts = [generate_text(seed, rng.choice([1, 4, 30, 90])) for seed in range(25)]
    texts = [
        "".join(
            part + rng.choice(" \n")
            for part in [*rng.choices(parts, k=4), *words(("own", n), 3)]
        )
        for n in range(80)
    ]
    reordered_df = documents(spark, texts).sortWithinPartitions(xxhash64("doc_id"))
    assert collect_rows(remove_duplicate_spans(reordered_df), "doc_id", "text") == list(
        enumerate(remove_repeats_brute_force(texts, UnitConfig()))
    )
