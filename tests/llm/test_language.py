import re
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from earshot.llm import language, queries
from earshot.llm.language import LanguageProfiles, TextVectorizer
from tests.llm.support import DOCUMENTS_SCHEMA, documents, generate_text
from tests.support import assert_same_rows, create_df, collect_rows, collect_values

ALPHABETS = {"latin": "aeiklmnst", "cyrillic": "аеиклмнст"}


def compute_reference_embedding(vectorizer: TextVectorizer, text: str) -> np.ndarray:
    embedding = np.zeros(vectorizer.dimensions, np.int64)
    ngram_size = vectorizer.gram_letters
    for word in (f" {letters} " for letters in re.findall(r"[^\W\d_]+", text.lower())):
        for start in range(len(word) - ngram_size + 1):
            embedding += np.prod(
                [
                    np.roll(vectorizer.letter(word[start + offset]), offset)
                    for offset in range(ngram_size)
                ],
                axis=0,
            )
    return embedding


@pytest.mark.parametrize("gram_letters", [3, 5])
def test_embeddings_match_reference_across_block_boundaries(monkeypatch, gram_letters):
    monkeypatch.setattr(language, "_BLOCK_CHARS", 37)
    monkeypatch.setattr(language, "_BLOCK_GRAMS", 5)
    vectorizer = TextVectorizer(64, gram_letters)
    texts = ["", "A", "12 ?", "Größe, ÉTÉ\n世界語", generate_text(1, 100), "ab"]
    expected = np.array(
        [compute_reference_embedding(vectorizer, text) for text in texts]
    )
    assert (vectorizer.bundle(texts, np.arange(6)) == expected).all()
    assert (
        vectorizer.bundle(texts, np.arange(6) % 2)
        == [expected[::2].sum(0), expected[1::2].sum(0)]
    ).all()


def test_identifies_language_from_full_text_and_rejects_unknown_scripts(spark):
    rows = [
        {"text": generate_text(lang, 2000, letters), "lang": lang}
        for lang, letters in ALPHABETS.items()
    ]
    rows += [
        {**rows[0], "lang": "twin"},
        {"text": "unlabelled"},
        {"text": "123", "lang": "digits"},
    ]
    profiles = LanguageProfiles.learn(
        create_df(
            spark,
            DOCUMENTS_SCHEMA,
            [{"doc_id": n, **row} for n, row in enumerate(rows)],
        )
    )
    assert profiles.languages == ["cyrillic", "latin", "twin"]

    mixed_script_text = f"{generate_text(1, 110_000, ALPHABETS['latin'])} {generate_text(2, 150_000, ALPHABETS['cyrillic'])}"
    uppercase_text = generate_text(3, 20, ALPHABETS["latin"]).upper()
    greek_text = generate_text(4, 50, "αβγδε")
    docs = documents(
        spark, [None, "", "42 !", uppercase_text, mixed_script_text, greek_text]
    )
    predictions = collect_rows(profiles.identify(docs))
    assert [lang for _, lang, _ in predictions[:5]] == [
        "und",
        "und",
        "und",
        "latin",
        "cyrillic",
    ]
    assert [score > 0.2 for *_, score in predictions] == [
        False,
        False,
        False,
        True,
        True,
        False,
    ]
    assert collect_values(profiles.rejects(docs), "doc_id") == [0, 1, 2, 5]


def test_unlabeled_corpus_rejects_only_texts_without_letters(spark):
    docs = documents(spark, ["some text", "42"])
    profiles = LanguageProfiles.learn(docs)
    assert collect_rows(profiles.identify(docs)) == [(0, "und", 0), (1, "und", 0)]
    assert collect_values(profiles.rejects(docs), "doc_id") == [1]


def test_identifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = queries.read_table(spark, data_dir, "documents")
    predictions_df = queries.document_languages(spark, data_dir)
    joined_df = docs.join(predictions_df, "doc_id")
    is_correct = collect_values(
        joined_df.filter("held_out"), col("lang") == col("lang_pred")
    )
    assert len(is_correct) > 100 and mean(is_correct) >= 0.97

    mislabeled_df = joined_df.withColumn(
        "lang", when(col("held_out"), "wrong").otherwise(col("lang"))
    )
    mislabeled_df.select(*docs.columns).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), predictions_df)
