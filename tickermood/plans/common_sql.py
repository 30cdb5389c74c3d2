"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The reference queries compute each result in the most direct way, without optimizing for scale, and share
no code with the Spark jobs that are tested against them.
"""

from __future__ import annotations

SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
STORE_KEY = "year, month, day, hour, minute, second, cleaned_tweet"
STORE_COLUMNS = "seq, year, month, day, hour, minute, second, ticker, sentiment_score, cleaned_tweet, text"
MONTH_NAMES = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"


def not_null(columns: str) -> str:
    """Return a SQL predicate requiring all of the comma-separated columns to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns.split(", "))


def mean(score: str = "sentiment_score", over: str = "") -> str:
    """Return SQL for the exact mean, rounded half-even to three decimal places."""
    return f"round_even(sum(round({score} * 10000)) {over} / (10 * count({score}) {over}), 0) / 1000 + 0.0"


def sentiment_class(score: str, threshold: str = "0.3") -> str:
    """Return SQL that classifies a score as positive, negative or neutral."""
    return f"if({score} >= {threshold}, 'positive', if({score} <= -{threshold}, 'negative', 'neutral'))"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def tokens(text: str) -> str:
    """Return SQL that tokenizes text on whitespace."""
    return f"regexp_extract_all({text}, '[^{SPACE}]+')"


def words(text: str) -> str:
    """Return SQL that extracts lower-cased tokens of two or more characters."""
    return f"[lower(t) FOR t IN {tokens(text)} IF length(t) > 1]"


def strip_noise(text: str) -> str:
    """Return SQL that strips URLs, @mentions, hashtags, non-ASCII, emoticons, numeric prefixes and RT/FAV markers."""
    for pattern in (
        rf"(?i:https?://|www\.)[^{SPACE}]+",
        r"@[\pL\pN_]*",
        r"#[\pL\pN_]*",
        r"[^\x00-\x7f]",
    ):
        text = f"regexp_replace({text}, '{pattern}', '', 'g')"
    cleaned_tokens = rf"""[
        regexp_replace(regexp_replace(t, '^-?[0-9]+([.,][0-9]+)*', ''), '\b(RT|FAV)\b', '', 'g')
        FOR t IN {tokens(text)} IF NOT regexp_full_match(t, '(?i)[:;=]-?[()dops\\/]+')]"""
    return f"trim(regexp_replace(array_to_string({cleaned_tokens}, ' '), ' +', ' ', 'g'), ' ')"


def strip_punctuation(text: str) -> str:
    """Return SQL that collapses runs of punctuation, digits and whitespace to one space and trims the result."""
    return f"trim(regexp_replace({text}, '[[:punct:]0-9{SPACE}]+', ' ', 'g'), ' ')"


CASHTAGS = (
    rf"[upper(t[2:]) FOR t IN {tokens('text')} IF regexp_full_match(t, '\$\pL+')]"
)
TICKERS = f"list_sort(list_distinct({CASHTAGS}))"
LOOSE_TAGS = r"""list_distinct([
    upper(t[2:]) FOR t IN regexp_extract_all(text, '\$[\pL\pN_]+') IF regexp_full_match(t, '\$[A-Za-z]+')])"""

CREATED_INSTANT = rf"""CASE WHEN
    regexp_full_match(created_at, '[A-Za-z]{{3}} \w{{3}} \d\d \d\d:[0-5]\d:[0-5]\d [+-]\d\d[0-5]\d \d{{4}}')
    AND created_at[12:13] <= '23' AND created_at[22:25] <= '1800' AND created_at[27:] > '0000'
    THEN try(
        make_date(created_at[27:]::INT, list_position({MONTH_NAMES}, created_at[5:7]), created_at[9:10]::INT)
        + created_at[12:19]::TIME
        - to_minutes((created_at[22:23]::INT * 60 + created_at[24:25]::INT) * if(created_at[21] = '-', -1, 1))
    ) END"""

TIMED_MENTIONS = """
    SELECT *, event_date::TIMESTAMP + to_hours(hour) AS hour_start,
           event_date::TIMESTAMP + to_hours(hour) + to_minutes(minute) + to_seconds(second) AS posted
    FROM mentions
    WHERE ticker IS NOT NULL AND event_date IS NOT NULL
      AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59 AND second BETWEEN 0 AND 59"""


def _json_integer(path: str) -> str:
    return f"if(json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> '{path}' AS BIGINT), NULL)"


FEED_EVENTS = f"""
    SELECT seq, {to_utc('received_at')} AS received_at, value, doc,
           doc ->> 'created_at' AS created_at, doc ->> 'text' AS text, {_json_integer('$.id')} AS post_id,
           {_json_integer('$.user.id')} AS author_id, doc ->> '$.user.screen_name' AS screen_name,
           {_json_integer('$.user.followers_count')} AS followers,
           {_json_integer('$.in_reply_to_status_id')} AS parent_id,
           {_json_integer('$.retweeted_status.id')} AS original_id,
           {_json_integer('$.delete.status.id')} AS deleted_id
    FROM (SELECT *, if(try(json_type(value)) = 'OBJECT', value, NULL) AS doc FROM raw_feed)"""

FEED_POSTS = f"""
    SELECT *, count(*) OVER (PARTITION BY post_id) AS deliveries
    FROM ({FEED_EVENTS}) WHERE post_id IS NOT NULL AND text IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY post_id)"""
