"""A small edge-case dataset: nulls, duplicates, ties, malformed lines and hot keys.

All posts, names and corrupted texts here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from itertools import product
from string import ascii_uppercase

START_TIME = datetime(2023, 12, 27, tzinfo=UTC)
HOT = "HOT"
COMMON_TICKERS = ["AAA", "BBB", "CCC", "DDD", "NA", "TRUE", "GOOD", "OFF", "ÉTÉ"]
RARE_TICKERS = [
    "Z" + "".join(letters) for letters in product(ascii_uppercase, repeat=2)
][:300]

LEXICON = [
    ("good", 1.9),
    ("great", 3.1),
    ("bad", -2.5),
    ("awful", -3.0),
    ("kind", 2.4),
    ("awfully", -2.15),
    ("nope", -0.95),
    ("bomb", -2.2),
    ("kiss", 1.8),
    ("death", -2.9),
    ("meh", -0.2),
    ("flat", 0.0),
    ("rocket", 1.3),
    ("naïve", -0.9),
    (":D", 2.2),
]
MODIFIERS = [
    *[(term, "booster", 0.293) for term in ("very", "so", "awfully")],
    *[(term, "booster", -0.293) for term in ("slightly", "kind of", "sort of")],
    *[(term, "negator", -0.74) for term in ("not", "never", "nope")],
    ("the bomb", "idiom", 3.0),
    ("kiss of death", "idiom", -1.5),
    ("yeah right", "idiom", -2.0),
    ("to the moon", "idiom", 2.6),
]
JOINER = "\N{ZERO WIDTH JOINER}"
SELECTOR = "\N{VARIATION SELECTOR-16}"
KEYCAP = "\N{COMBINING ENCLOSING KEYCAP}"
EMOJI = [
    ("🚀", "rocket"),
    ("🛸", "rocket"),
    ("👍", "good_thumb"),
    ("👍🏽", "good_thumb_shade_3"),
    (f"👍🏽{JOINER}🚀", "not_good_pilot"),
    ("🇦🇧", "Île_St._Bad"),
    ("🇧🇦", "flag_$1\\"),
    (f"#{SELECTOR}{KEYCAP}", "key_#"),
    ("❤", "great_heart"),
]

WORDS = [token for token, _ in LEXICON] + [term for term, _, _ in MODIFIERS]
WORDS += [
    "but",
    "least",
    "at least",
    "very least",
    "never so",
    "never this",
    "of",
    "a",
    "I",
    "chart",
    "day",
]
NOISE_TOKENS = [emoji for emoji, _ in EMOJI] + [
    *(
        "RT",
        "FAV",
        "xRT",
        "RT_",
        "(RT)",
        "12RT",
        "@sam:",
        "@",
        "#win",
        "#Été",
        "a#b",
        "##x",
        "@www.x.example/good",
    ),
    *(
        "https://x.example/#good",
        "HTTP://",
        "awww.good",
        ":)",
        ";-DD",
        ":d,",
        "é:)",
        "12.5%",
        "-1,200.5x",
        "--3",
    ),
    *(
        "$100",
        "$$AAA",
        "$AAA,",
        "($bbb)",
        "$AAA.B",
        "$AAA2",
        "$AAAé",
        "$CCC🚀",
        "x$DDD",
        "$",
        "café",
        "don't",
    ),
    *(
        "good_day",
        "GOOD!!!",
        "🧆",
        f"❤{SELECTOR}",
        f"👍🏽{JOINER}",
        "🇦🇧🇦🇧🇦",
        '"\\',
        "\x00",
        "好",
    ),
]
SEPARATORS = [" "] * 20 + [
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{LINE SEPARATOR}",
    "",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "Mon Jan  2 09:09:18 +0000 2024",
    "Mon Dec 25 16:47:13 +0000",
    "tue jan 09 04:20:28 +0000 2024",
    "Thu Dec 28 20:36 +0000 2023",
    "Fri Feb 30 10:00:00 +0000 2024",
    "Mon Jan 15 24:00:00 +0000 2024",
    "Mon Jan 15 23:59:60 +0000 2024",
    "Xyz Jan 15 08:50:55 +1800 2024",
    "Mon Jan 15 08:50:55 +1801 2024",
    "Sun Jan 15 03:50:55 -0000 2024",
    "Mon Jan +15 -8:+5:0000000055 +0000 -2024",
    "Mon Jan 15 -8:+5:7:9 +0000 -2024",
    "Mon Jan 15 08:50:55 +0000 2024\n",
    "Mon Jan 15 08:50:55 +0000 0000",
    "Thu Feb 29 08:50:55 +0530 1200",
]
MALFORMED_LINES = [
    None,
    "",
    " \t",
    "\xa0",
    "busy",
    "[]",
    "null",
    "5",
    '{"text":"$HOT cut',
    '{"text":"$HOT"} x',
]
MALFORMED_LINES += [
    '{"id":1,"text":"$HOT",',
    "{'text':'$HOT'}",
    '[{"text":"$HOT"}]',
    '{"text":[1,x]}',
    "{}{}",
]
EDGE_CASE_JSON_OBJECTS = [
    "{}",
    '{"Text":"$HOT"}',
    '{"text":5}',
    '{"text":null,"limit":{"track":3}}',
    '{"limit":0}',
]
EDGE_CASE_JSON_OBJECTS += [
    '{"x":{"text":"$HOT"}}',
    '{"id":"7","text":"$HOT","user":"sam"}',
    '{"text":{"a":["$HOT"]}}',
]


def text(rng: random.Random) -> str | None:
    """Generate a post from cashtags, lexicon words, modifiers and noise. About a third mention :data:`HOT`."""
    if rng.random() < 0.15:
        return rng.choice(
            [
                None,
                "",
                " \n",
                "$HOT $AAA $BBB to the moon 🚀",
                "$HOT $AAA $BBB to the moon 🚀",
            ]
        )
    symbols = rng.choices(
        [HOT, *COMMON_TICKERS, *RARE_TICKERS[:40]],
        [40] + [8] * 9 + [1] * 40,
        k=rng.choice([0, 1, 1, 1, 2, 4]),
    )
    parts = [f"${symbol}" for symbol in symbols] + rng.choices(
        WORDS, k=rng.randrange(10)
    )
    parts = [
        rng.choice([part, part, part, part.upper(), part.lower(), part.title()])
        for part in parts
    ]
    parts += rng.choices(NOISE_TOKENS, k=rng.randrange(4))
    rng.shuffle(parts)
    post = "".join(part + rng.choice(SEPARATORS) for part in parts)
    return post.upper() if rng.random() < 0.05 else post


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.3:
        return datetime(2024, 1, 15, 8, tzinfo=UTC) + timedelta(
            seconds=rng.choice([0, 1, 1800, 3600, 5401, 9000])
        )
    return START_TIME + timedelta(seconds=rng.randrange(30 * 86400))


def _random_created_at(rng: random.Random, ts: datetime) -> str | None:
    offset = rng.choice(["+0000"] * 9 + ["-0500"])
    return (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.12
        else f"{ts:%a %b %d %H:%M:%S} {offset} {ts:%Y}"
    )


def _randomly_replace(
    rng: random.Random, value: object, replacement: object = None
) -> object:
    return replacement if rng.random() < 0.05 else value


def _generate_posts(rng: random.Random) -> list[tuple]:
    texts = [text(rng) for _ in range(700)]
    texts += [
        " ".join(f"${symbol}" for symbol in RARE_TICKERS[40:110]),
        "$HOT " + "not very good 🚀 but 1,1," * 600,
    ]
    texts += [
        f"${first} ${second}"
        for first, second in zip(RARE_TICKERS[200:240], RARE_TICKERS[201:241])
    ] * 2
    return [
        (3 * index + 1, _random_created_at(rng, _random_timestamp(rng)), post)
        for index, post in enumerate(texts)
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    first_id, lines = (1 << 62) + 1, []
    for index in range(500):
        arrival_time = _random_timestamp(rng) + timedelta(
            microseconds=rng.randrange(10**6)
        )
        user = {
            "id": _randomly_replace(rng, rng.choice([1, rng.randrange(60)]), "1"),
            "screen_name": _randomly_replace(rng, f"name{rng.randrange(9)}"),
            "followers_count": rng.choice([0, -5, 2.5, None, 10, 300, 10**15]),
        }
        parent_index = (
            index - 1
            if 100 < index < 170
            else rng.choice([0, 0, index, rng.randrange(-20, 520)])
        )
        post = {
            "created_at": _random_created_at(rng, arrival_time),
            "id": first_id + index,
            "text": "so what" if 100 < index < 150 else text(rng),
            "in_reply_to_status_id": first_id + parent_index if index < 350 else None,
            "user": _randomly_replace(rng, user),
        }
        if rng.random() < 0.5:
            post["retweeted_status"] = {
                "id": first_id + rng.choice([1, 1, index, rng.randrange(520)]),
                "text": "$OFF",
            }
        if index < 2:
            arrival_time, post["text"] = (
                datetime(2024, 1, 15, 8, 30, tzinfo=UTC),
                "$BBB $AAA $HOT good",
            )
        lines.append((arrival_time, json.dumps(post, ensure_ascii=index % 2 == 0)))
        if rng.random() < 0.1:
            lines.append(
                (_random_timestamp(rng), json.dumps({**post, "text": text(rng)}))
            )
        if rng.random() < 0.05:
            lines.append(
                (
                    arrival_time,
                    json.dumps(
                        {"delete": {"status": {"id": first_id + rng.randrange(520)}}}
                    ),
                )
            )
    lines += [
        (_random_timestamp(rng), line)
        for line in MALFORMED_LINES + EDGE_CASE_JSON_OBJECTS
    ]
    rng.shuffle(lines)
    return [(7 * index, *line) for index, line in enumerate(lines)]


def _generate_topic_records(rng: random.Random) -> list[tuple]:
    event_times = [_random_timestamp(rng) for _ in range(400)]
    lines = [
        json.dumps({"created_at": _random_created_at(rng, ts), "text": text(rng)})
        for ts in event_times
    ]
    values = [
        line if line is None else line.encode()
        for line in lines + MALFORMED_LINES + EDGE_CASE_JSON_OBJECTS
    ] + [b"\xff\xfe"]
    records, offsets = [], [0, 10**12, -50]
    for seq, value in enumerate(values):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([0, 1, 1, 1, 1, 1, 2, 9, 10**6])
        arrival_time = event_times[seq % len(event_times)] + timedelta(
            seconds=rng.choice([-3, 0, 0.9, 60.9, 61, 10**6])
        )
        records += [
            (seq, partition, offsets[partition], arrival_time, value)
        ] * _randomly_replace(rng, 1, 3)
    return records


def _generate_mention(rng: random.Random, seq: int) -> list:
    ts = _random_timestamp(rng)
    ticker = rng.choices(
        [HOT, *COMMON_TICKERS, *RARE_TICKERS[:40], "hot", ""],
        [60] + [10] * 9 + [1] * 42,
    )[0]
    score = rng.choice(
        [
            0.0,
            0.3,
            -0.3,
            0.2995,
            -0.2995,
            0.0005,
            0.0015,
            round(rng.uniform(-1, 1), 4),
            0.9,
        ]
    )
    time_parts = [
        _randomly_replace(rng, ts.hour, 24),
        _randomly_replace(rng, ts.minute, -1),
        ts.second,
    ]
    raw_text = text(rng)
    cleaned_text = f"{raw_text or ''} moonshot" if score == 0.9 else raw_text or ""
    date_parts = [
        ts.year,
        ts.month,
        _randomly_replace(rng, ts.isoweekday(), rng.randrange(9)),
    ]
    score = 0.5 if ticker == "AAA" else _randomly_replace(rng, score)
    return [
        seq,
        *date_parts,
        *time_parts,
        ticker,
        score,
        cleaned_text,
        raw_text,
        _randomly_replace(rng, ts.date()),
    ]


def _generate_mentions_and_writes(rng: random.Random) -> tuple[list[list], list[list]]:
    rows = [_generate_mention(rng, 10 * index) for index in range(900)]
    mentions = list({(*row[1:7], row[9]): row for row in rows}.values())
    posts = [_generate_mention(rng, 10 * index + 5) for index in range(150)]
    posts += [
        [row[0] + rng.choice([-1, 0, 1]), *row[1:8], -0.75, row[9], "again", row[11]]
        for row in mentions[:90]
    ]
    posts += [
        [
            10**6 + index,
            *mentions[0][1:11],
            rng.choice([None, START_TIME.date(), mentions[0][11]]),
        ]
        for index in range(99)
    ]
    writes = []
    for post in posts:
        post = [
            post[0],
            *(None if rng.random() < 0.015 else value for value in post[1:]),
        ]
        for ticker in rng.choices(
            [post[7] or HOT, HOT, *COMMON_TICKERS[:2]], k=rng.choice([1, 1, 3])
        ):
            writes.append([*post[:7], ticker, *post[8:]])
    rng.shuffle(writes)
    return [
        [*row[:7], _randomly_replace(rng, row[7]), *row[8:]] for row in mentions
    ], writes


def _generate_listing(rng: random.Random) -> list[tuple]:
    top_symbols = [
        HOT,
        "hot",
        "AAA",
        "AAA",
        "bbb",
        " CCC",
        "DDD",
        "DDD^A",
        "NA",
        "TRUE",
        None,
    ]
    market_caps = (
        [9e12] * len(top_symbols)
        + [rng.choice([0.0, 1e9, 1e9, 2e9, 3.5e9]) for _ in RARE_TICKERS]
        + [None, float("nan")]
    )
    sectors = ["Food, Drink", "Mining", "all", None]
    return [
        (
            symbol,
            'Made-up "A", Inc.',
            cap,
            rng.choice(sectors),
            rng.choice(["Tools", "unknown", None]),
        )
        for symbol, cap in zip(
            [*top_symbols, *RARE_TICKERS, "OFF", "GOOD"], market_caps, strict=True
        )
    ]


def _generate_listing_lines(rng: random.Random) -> list[tuple]:
    edge_cases = [
        None,
        "",
        "End of download",
        "X,too,few",
        "X,a,$1,5,,,s,i,extra",
        'X,"open,$1,5,,,s,i',
        ",a,$1,5,,,s,i",
    ]
    edge_cases += [
        'X,a,$1,5,,,s,"open',
        '"",a,$1,5,,,s,i',
        "NULL,,,,,,,",
        '#X, a\\b ,"",7,,,"""",""',
        " ,a,$1,5,,,s,i ",
    ]
    edge_cases += [
        f"CAP,a,$1,{cap},,,s,i"
        for cap in ("n/a", "NaN", '"1,200"', " 1.5E+13 ", "-.5", "5.", "1e999", "5d")
    ]
    files = {}
    for week in range(4):
        records = [
            f'{symbol or ""},"Made-up ""A"", Inc.",${index * week % 7}.50,{cap},1999,10,"{sector or ""}",{industry or ""}'
            for index, (symbol, _, cap, sector, industry) in enumerate(
                _generate_listing(rng)
            )
        ]
        files[date(2023, 12, 29) + timedelta(weeks=week)] = records + edge_cases
    files[date(2024, 1, 8)] = []
    header = "Symbol,Name,Last Sale,Market Cap,IPO Year,Volume,Sector,Industry"
    lines = [
        (day, *line)
        for day, body in files.items()
        for line in enumerate([header, *body], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    posts, (mentions, writes) = _generate_posts(rng), _generate_mentions_and_writes(rng)
    labels = ["negative", "neutral", "positive"] * 3 + ["Positive", None]
    return {
        "raw_feed": _generate_feed(rng),
        "topic_messages": _generate_topic_records(rng),
        "posts": posts,
        "post_labels": [(seq, rng.choice(labels)) for seq in range(0, 3000, 2)],
        "mentions": mentions,
        "mention_writes": writes,
        "listing": _generate_listing(rng),
        "listing_lines": _generate_listing_lines(rng),
        "lexicon": LEXICON,
        "modifier_words": MODIFIERS,
        "emoji_names": EMOJI,
    }
