"""Sentiment lexicons: tables of ``token``, ``kind`` and ``valence``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower

from earshot.schemas import LEXICON, to_ddl

# English modifiers that intensify, dampen or negate the words that follow them.
MODIFIERS = {
    "booster": "absolutely completely extremely highly incredibly really seriously so super totally utterly very",
    "dampener": "almost barely fairly kinda marginally mildly partly slightly somewhat sorta",
    "negator": "aren't can't cannot didn't doesn't don't hardly isn't neither never no nor not wasn't without won't",
}

# Common product sentiment words, keyed by valence. Enough to try out the library; use a full lexicon in production.
STARTER_WORDS = {
    3.0: "adore amazing awesome best brilliant excellent fantastic flawless love perfect superb wonderful 😍",
    2.0: "beautiful enjoy good great happy impressive lovely recommend reliable 👍 🎉",
    1.0: "comfortable decent easy fast fine handy nice smooth solid sturdy useful",
    -1.0: "clunky confusing dull expensive flimsy meh noisy slow weak",
    -2.0: "annoying bad broken buggy disappointed disappointing faulty overpriced poor regret ugly 👎 😞",
    -3.0: "awful disgusting dreadful hate horrible scam terrible useless worst 😡",
}


def build_default_lexicon(spark: SparkSession) -> DataFrame:
    rows = [
        (word, "word", valence)
        for valence, words in STARTER_WORDS.items()
        for word in words.split()
    ]
    return spark.createDataFrame(rows, to_ddl(LEXICON)).union(
        _build_modifier_lexicon(spark)
    )


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon from Parquet or from a tab-separated ``.txt`` file, the format most are published in.

    Each text line contains a word and its valence; extra fields are ignored. English modifiers are added to text lexicons.
    """
    if not path.endswith(".txt"):
        return spark.read.schema(to_ddl(LEXICON)).parquet(path)
    raw_df = spark.read.csv(
        path, "token string, valence double", sep="\t", quote=""
    ).dropna()
    words_df = raw_df.groupBy(
        lower("token").alias("token"), lit("word").alias("kind")
    ).avg("valence")
    modifiers_df = _build_modifier_lexicon(spark)
    return modifiers_df.union(words_df.join(modifiers_df, "token", "left_anti"))


def _build_modifier_lexicon(spark: SparkSession) -> DataFrame:
    rows = [
        (word, kind, None)
        for kind, words in MODIFIERS.items()
        for word in words.split()
    ]
    return spark.createDataFrame(rows, to_ddl(LEXICON))
