import math
import string

import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot import schemas
from earshot.operators.sentiment import (
    Lexicon,
    score_posts,
    with_sentiment_compound,
    with_overall_sentiment,
)
from earshot.sources.lexicons import read_lexicon, build_default_lexicon
from tests.odd_tables import LEXICON, WORDS
from tests.support import get_executed_plan, create_df, collect_rows, collect_values


def normalize_score(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 4)


def compute_reference_score(text: str) -> float | None:
    if not text.strip():
        return None
    words = [
        word
        for raw_token in text.split()
        if (word := raw_token.strip(string.punctuation))
    ]
    lower_words = [word.lower() for word in words]
    token_kinds = {token: kind for token, kind, _ in LEXICON}
    valences = {
        token: valence for token, kind, valence in LEXICON if kind == "word" and valence
    }
    total = 0.0
    for i, word in enumerate(lower_words):
        if word not in valences:
            continue
        preceding_kinds = [
            token_kinds.get(token) for token in reversed(lower_words[:i])
        ][:3]
        intensity = abs(valences[word]) + 0.733 * (
            words[i].isupper() and not text.isupper()
        )
        for kind, weight in zip(preceding_kinds, (1, 0.95, 0.9)):
            intensity += {"booster": 0.293, "dampener": -0.293}.get(kind, 0) * weight
        contrast = (
            1
            if "but" not in lower_words
            else 0.5 if i < lower_words.index("but") else 1.5
        )
        total += (
            math.copysign(1, valences[word])
            * intensity
            * (-0.74) ** preceding_kinds.count("negator")
            * contrast
        )
    total = round(total, 9)
    return normalize_score(
        total and total + math.copysign(0.292 * min(text.count("!"), 4), total)
    )


@pytest.fixture(scope="module", params=["inline", "joined"])
def scores(request, spark):
    lexicon = Lexicon(
        create_df(spark, schemas.LEXICON, LEXICON),
        max_inline=100 if request.param == "inline" else 2,
    )

    def score_texts(texts):
        df = create_df(spark, {"id": "int", "text": "string"}, list(enumerate(texts)))
        return [
            compound
            for _, compound in collect_rows(
                with_sentiment_compound(df, "text", lexicon), "id", "compound"
            )
        ]

    return score_texts


def test_applies_each_scoring_rule(scores):
    raw_scores = {
        "the phone": 0,
        "(good)": 1.7,
        "a GOOD phone": 1.7 + 0.733,
        "A GOOD PHONE": 1.7,
        "very bad": -1.9 - 0.293,
        "very a b good": 1.7 + 0.293 * 0.9,
        "very a b c good": 1.7,
        "very - - - good": 1.7 + 0.293,
        "barely meh": -0.2 + 0.293,
        "isn't very good": (1.7 + 0.293) * -0.74,
        "not not good": 1.7 * 0.74**2,
        "good, BUT bad but good": 0.5 * 1.7 + 1.5 * (-1.9 + 1.7),
        "bad!!!!!!": -1.9 - 4 * 0.292,
        "very blank!": 0,
        "NAÏVE\u00a0but\u3000👍": 0.5 * (-0.7 - 0.733) + 1.5 * 1.5,
    }
    assert scores(raw_scores) == [
        normalize_score(total) for total in raw_scores.values()
    ]


def test_blank_text_scores_null_and_duplicates_are_preserved(scores):
    assert scores([None, "", " \u00a0\n", "good", "good"]) == [
        None,
        None,
        None,
        normalize_score(1.7),
        normalize_score(1.7),
    ]


def test_scores_word_at_end_of_long_text(scores):
    assert scores(["word " * 200_000 + "bad"]) == [normalize_score(-1.9)]


@given(
    st.lists(
        st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join),
        min_size=100,
        max_size=100,
    )
)
def test_scores_match_reference_implementation(scores, texts):
    assert scores(texts) == [compute_reference_score(text) for text in texts]


def test_empty_lexicon_scores_zero(spark):
    df = create_df(spark, {"text": "string"}, [("good!",)])
    assert collect_values(
        with_sentiment_compound(
            df, "text", Lexicon(create_df(spark, schemas.LEXICON, []))
        ),
        "compound",
    ) == [0.0]


def test_default_and_file_lexicons_include_modifiers(spark, tmp_path):
    path = tmp_path / "words.txt"
    path.write_text(
        'Good\t1.0\t0.5\t[1, 1]\ngood\t3.0\nnot\t-1.0\n"odd\t1.0\nno valence\n'
    )
    df = create_df(spark, {"text": "string"}, [("not very good",)])
    for lexicon_df in (build_default_lexicon(spark), read_lexicon(spark, str(path))):
        assert lexicon_df.count() == lexicon_df.select("token").distinct().count()
        assert collect_values(
            with_sentiment_compound(df, "text", Lexicon(lexicon_df)), "compound"
        ) == [normalize_score(2.293 * -0.74)]


def test_scoring_plan_has_no_shuffle_join_or_python_udf(spark, lexicon):
    plan = get_executed_plan(
        with_sentiment_compound(
            spark.range(9).selectExpr("string(id) AS text"), "text", lexicon
        )
    )
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))


def test_title_takes_precedence_and_nulls_are_filled_after_scoring(spark, lexicon):
    schema = {
        "uri": "string",
        "title": "string",
        "text": "string",
        "description": "string",
        "likes": "bigint",
    }
    rows = [
        ("a", "plain", "bad", "good", 1),
        ("b", None, " ", None, None),
        ("c", "", None, "good", 2),
    ]
    posts_df = create_df(spark, schema, rows)
    assert collect_rows(
        score_posts(posts_df, lexicon),
        "uri",
        "title",
        "text",
        "likes",
        "text_sentiment",
        "sentiment",
    ) == [
        ("a", "plain", "bad", 1, "negative", "neutral"),
        ("b", "unknown", " ", None, "unknown", "unknown"),
        ("c", "", "unknown", 2, "unknown", "positive"),
    ]
    overall_df = with_overall_sentiment(posts_df, lexicon)
    assert collect_rows(overall_df, "uri", "sentiment") == [
        ("a", "neutral"),
        ("b", "unknown"),
        ("c", "positive"),
    ]


@pytest.mark.parametrize("max_inline", [10, 0])
def test_inline_and_joined_lexicons_deduplicate_tokens_consistently(spark, max_inline):
    entries = [
        ("fine", "word", -1.0),
        ("fine", "word", 2.0),
        ("fine", "negator", None),
        (None, "word", 1.0),
    ]
    lexicon = Lexicon(create_df(spark, schemas.LEXICON, entries), max_inline)
    scored_df = with_sentiment_compound(
        create_df(spark, {"text": "string"}, [("fine",)]), "text", lexicon
    )
    assert collect_values(scored_df, "compound") == [normalize_score(2.0)]
