"""Tests for text cleaning and tokenization. All posts are synthetic."""

from __future__ import annotations

import random
import string
import sys

import pytest
from pyspark.sql.functions import col, regexp_replace, struct

from tests import awkward
from tests.support import evaluate_column_function, named_tickers
from tickermood.functions import tags, text
from tickermood.functions.emoji import EmojiNames
from tickermood.operators.enrich import clean_text

FRAGMENTS = [
    *(
        "http://",
        "HTTPS://",
        "www.",
        "wWw",
        "@",
        "#",
        "RT",
        "FAV",
        ":",
        ";",
        "=",
        "-",
        ")",
        "D",
        "\\",
        "1",
        "23",
    ),
    *(
        ".",
        ",",
        "_",
        "a",
        "é",
        "好",
        "İ",
        "ß",
        "٣",
        "$",
        "🚀",
        "\x00",
        " ",
        " ",
        " ",
        "\n",
        "\xa0",
        "\x1f",
    ),
]


def generate_random_texts(fragments: list[str], count: int = 20_000) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(count)]


def assert_cases(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate_column_function(spark, column_fn, cases))) == cases


def test_social_noise_is_stripped(spark):
    cases = {
        "RT @sam $ABC up #stocks https://example.com/x :)": "$ABC up",
        "café\xa0au lait": "cafau lait",
        "awww.x.example/a b http://": "a b http://",
        "@sam_www.x.example/path rest": "rest",
        "12RT -1,200.5x 12-5 a1 RT_ (FAV) rt": "x -5 a1 RT_ () rt",
        ":smiling_face: ;-DD :d,": ":smiling_face: :d,",
        " \n": "",
        None: None,
    }
    assert_cases(spark, text.strip_social_noise, cases)


def test_cleaning_rules_are_configurable(spark):
    assert_cases(
        spark,
        lambda post: text.strip_social_noise(post, ["handles"]),
        {"RT @sam #win café": "RT #win café"},
    )
    with pytest.raises(ValueError, match="unknown cleaning rules"):
        text.strip_social_noise(col("text"), ["typos"])


def test_combined_regexes_match_sequential_rules(spark):
    def apply_rules_sequentially(post):
        for pattern in text.SOCIAL_NOISE_PATTERNS.values():
            post = regexp_replace(post, pattern, "")
        return text.collapse_white_space(post)

    posts = generate_random_texts(FRAGMENTS)
    cleaned_posts = evaluate_column_function(spark, apply_rules_sequentially, posts)
    assert (
        evaluate_column_function(spark, text.strip_social_noise, posts) == cleaned_posts
    )
    assert evaluate_column_function(
        spark, text.plain_words, posts
    ) == evaluate_column_function(
        spark, text.strip_punctuation_and_digits, cleaned_posts
    )


def test_punctuation_and_digits_become_spaces(spark):
    stripped_chars = set(string.punctuation + string.digits)
    posts = [*generate_random_texts(FRAGMENTS, 2000), string.printable, "café…"]
    expected = [
        " ".join(
            "".join(" " if char in stripped_chars else char for char in post).split()
        )
        for post in posts
    ]
    assert (
        evaluate_column_function(spark, text.strip_punctuation_and_digits, posts)
        == expected
    )
    assert (
        evaluate_column_function(spark, text.strip_punctuation_and_digits, expected)
        == expected
    )


def test_whitespace_tokenization_matches_python_split(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    post = "x".join(characters)
    assert evaluate_column_function(spark, text.tokens, [post]) == [post.split()]


def test_word_length_is_checked_before_lowercasing(spark):
    posts = [*generate_random_texts(FRAGMENTS, 2000), "İ İİ i̇ a AB"]
    assert evaluate_column_function(spark, text.words, posts) == [
        [t.lower() for t in post.split() if len(t) > 1] for post in posts
    ]


def test_cashtags_match_only_whole_alphabetic_tokens(spark):
    cases = {
        "$abc and $XYZ $ABC": ["ABC", "XYZ", "ABC"],
        "$ABC, ($XYZ) $BRK.B $100 $ $$X $ABC🚀 🚀$ABC $e\N{COMBINING ACUTE ACCENT}": [],
        "$A\xa0$é\x1f$straße": ["A", "É", "STRASSE"],
        None: None,
    }
    assert_cases(spark, tags.cashtags, cases)
    posts = generate_random_texts([*FRAGMENTS, " $", " $a"], 5000)
    assert evaluate_column_function(spark, tags.tickers, posts) == list(
        map(named_tickers, posts)
    )


def test_loose_tags_allow_adjacent_punctuation(spark):
    assert_cases(
        spark,
        tags.loose_tags,
        {
            "($abc), $ABC.B x$De🚀": ["ABC", "DE"],
            "$ABC2 $ABC_ $ABCé $1": [],
            None: None,
        },
    )


def test_hashtags_match_only_at_token_start(spark):
    assert_cases(
        spark,
        tags.hashtags,
        {"#Win! #win a#b ##c x.example/#d\n#Été_1 #": ["win", "été_1"], None: None},
    )


def scan_for_emoji(post: str, names: dict[str, str]) -> tuple[str, list[str]]:
    replaced_text, matched_names = "", []
    while post:
        emoji = max(
            (emoji for emoji in names if post.startswith(emoji)), key=len, default=""
        )
        replaced_text += f":{names[emoji]}:" if emoji else post[0]
        matched_names += [names[emoji]] if emoji else []
        post = post[len(emoji) or 1 :]
    return replaced_text.replace(awkward.SELECTOR, ""), matched_names


@pytest.mark.parametrize(
    "names",
    [
        dict(awkward.EMOJI),
        {":)": "smile", "a": "🚀", "🚀": "a", "\ue000": "private", "": "nothing"},
        {},
    ],
    ids=["sequences", "ascii", "none"],
)
def test_emoji_lookup_uses_longest_match(spark, names):
    extra_fragments = [
        "🇦",
        "🇧",
        "🏽",
        "#",
        ":",
        ")",
        "$1",
        " ",
        "\ue000",
        "\ue001",
        awkward.JOINER,
        awkward.SELECTOR,
    ]
    posts = generate_random_texts([*names, *extra_fragments], 3000)
    emoji = EmojiNames(names)
    actual = evaluate_column_function(
        spark,
        lambda post: struct(emoji.replace(post), emoji.names_in(post)),
        [*posts, None],
    )
    assert list(map(tuple, actual)) == [
        *(scan_for_emoji(post, names) for post in posts),
        (None, None),
    ]


def test_cleaning_preserves_emoji_names_and_cashtag_letters(spark):
    emoji = EmojiNames(dict(awkward.EMOJI))
    cases = {
        "RT @sam: $abc very good 🚀 #win": "abc very good rocket",
        "👍🏽🧆": "good thumb shade",
        None: None,
    }
    assert_cases(spark, lambda post: clean_text(post, emoji), cases)


def test_cleaning_handles_very_long_tokens(spark):
    post = " ".join(
        [
            "@" + "a" * 200_000,
            "1,1" * 100_000,
            ":" + ")" * 200_000,
            "🚀" * 50_000,
            "end",
        ]
    )
    cleaned = evaluate_column_function(
        spark, lambda value: clean_text(value, EmojiNames({"🚀": "up"})), [post]
    )
    assert cleaned == ["up " * 50_000 + "end"]
