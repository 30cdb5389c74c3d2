"""Default dictionaries for bootstrapping a deployment that does not have its own yet."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from tickermood.sources.datasets import SCHEMAS, table_path

# A small lexicon of market terms, grouped by valence. It only gives coarse scores, so replace it with a full lexicon.
WORDS_BY_VALENCE = {
    3.0: "amazing awesome best excellent fantastic great love outstanding soaring stellar",
    2.0: "bullish confident gain gains good happy profit profitable rally strong surge win winner winning",
    1.0: "beat breakout growth hope rebound recovery rocket safe solid undervalued upgrade upside upwards",
    -1.0: "doubt downgrade downside downwards drop miss overvalued risk risky slowdown worried",
    -2.0: "bad bearish dump fail fear lawsuit loser losing loss losses plunge poor selloff weak",
    -3.0: "awful bankrupt collapse crash disaster fraud hate panic scam terrible worst worthless",
}

# Sentiment modifiers, keyed by (kind, weight).
MODIFIERS = {
    ("booster", 0.293): (
        "absolutely",
        "extremely",
        "hugely",
        "incredibly",
        "really",
        "so",
        "totally",
        "very",
    ),
    ("booster", -0.293): (
        "barely",
        "hardly",
        "kind of",
        "kinda",
        "slightly",
        "somewhat",
        "sort of",
    ),
    ("negator", -0.74): (
        "cannot",
        "cant",
        "dont",
        "isnt",
        "neither",
        "never",
        "nor",
        "not",
        "without",
        "wont",
    ),
    ("idiom", 3.0): ("the bomb", "to the moon"),
    ("idiom", -1.5): ("dead cat bounce", "kiss of death"),
    ("idiom", -2.0): ("falling knife", "yeah right"),
}

# The Unicode blocks of symbols, dingbats, pictographs and emoticons.
EMOJI_BLOCKS = (range(0x2600, 0x27C0), range(0x1F300, 0x1F700), range(0x1F900, 0x1FB00))


def unicode_emoji_names() -> dict[str, str]:
    """Map each symbol in :data:`EMOJI_BLOCKS` to its Unicode name, e.g. ``chart_with_upwards_trend``."""
    chars = (chr(code_point) for block in EMOJI_BLOCKS for code_point in block)
    symbols = (char for char in chars if unicodedata.category(char) == "So")
    return {
        symbol: unicodedata.name(symbol).lower().replace(" ", "_") for symbol in symbols
    }


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV lexicon whose first two columns are token and valence, averaging the valence of duplicate tokens."""
    entries = spark.read.csv(
        path, schema=SCHEMAS["lexicon"], sep="\t", quote=""
    ).dropna()
    return entries.groupBy("token").agg(avg("valence").alias("valence"))


def write_dictionaries(
    spark: SparkSession, data_dir: str, lexicon: DataFrame | None = None
) -> None:
    """Create the tables ``lexicon``, ``modifier_words`` and ``emoji_names``, which must not exist yet."""
    rows_by_table = {
        "lexicon": [
            (word, valence)
            for valence, words in WORDS_BY_VALENCE.items()
            for word in words.split()
        ],
        "modifier_words": [
            (term, *kind_and_weight)
            for kind_and_weight, terms in MODIFIERS.items()
            for term in terms
        ],
        "emoji_names": list(unicode_emoji_names().items()),
    }
    tables = {
        name: spark.createDataFrame(rows, SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }
    if lexicon is not None:
        tables["lexicon"] = lexicon
    for name, df in tables.items():
        df.hint("rebalance").write.parquet(
            table_path(data_dir, name), mode="errorifexists"
        )
