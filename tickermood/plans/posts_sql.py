"""DuckDB reference SQL for the queries in :mod:`tickermood.plans.posts`."""

from __future__ import annotations

from tickermood.plans import common_sql as sql


def with_time_parts(source: str) -> str:
    """Add the time columns to a query with a ``created_at`` column."""

    def parse_int(token: str) -> str:
        return f"if(regexp_full_match({token}, '[+-]?[0-9]{{1,9}}'), try_cast({token} AS INT), NULL)"

    return f"""
        SELECT * EXCLUDE (p, c),
               {parse_int('p[6]')} AS year, list_position({sql.MONTH_NAMES}, p[2]) AS month,
               list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], p[1]) AS day,
               {parse_int('c[1]')} AS hour, {parse_int('c[2]')} AS minute, {parse_int('c[3]')} AS second,
               if(year BETWEEN 1 AND 9999, try(make_date(year, month, {parse_int('p[3]')})), NULL) AS event_date
        FROM (SELECT *, string_split(created_at, ' ') AS p, string_split(p[4], ':') AS c FROM ({source}))"""


def with_emoji_names(source: str) -> str:
    """Add ``named_text`` and the matched emoji ``names`` to a query with ``text`` and a unique ``seq``."""
    return f"""
        WITH texts AS ({source}),
        characters AS (
            SELECT seq, text, unnest(string_split(text, '')) AS c, unnest(range(1, length(text) + 1)) AS start
            FROM texts
        ),
        candidates AS (
            SELECT seq, start, substr(text, start, size) AS emoji
            FROM characters, (SELECT DISTINCT length(emoji) AS size FROM emoji_names)
            WHERE c IN (SELECT emoji[1] FROM emoji_names)
        ),
        longest AS (
            SELECT seq, max({{start: start, stop: start + length(emoji), name: name}}) AS hit
            FROM candidates JOIN emoji_names USING (emoji) GROUP BY seq, start
        ),
        chosen AS (
            SELECT seq, list_reduce(list([hit] ORDER BY hit.start),
                                    lambda kept, one: if(one[1].start >= kept[-1].stop, kept || one, kept)) AS hits
            FROM longest GROUP BY seq
        ),
        pieces AS (
            SELECT seq, hit, lag(hit.stop, 1, 1) OVER (PARTITION BY seq ORDER BY hit.start) AS since
            FROM (SELECT seq, unnest(hits) AS hit FROM chosen)
        ),
        heads AS (
            SELECT seq, list(hit.name) AS names, max(hit.stop) AS stop,
                   string_agg(substr(text, since, hit.start - since) || ':' || hit.name || ':', ''
                              ORDER BY since) AS head
            FROM pieces JOIN texts USING (seq) GROUP BY seq
        )
        SELECT texts.*, if(text IS NULL, NULL, coalesce(names, [])) AS names,
               replace(coalesce(head, '') || substr(text, coalesce(stop, 1)), chr(65039), '') AS named_text
        FROM texts LEFT JOIN heads USING (seq)"""


def with_cleaned_text(source: str) -> str:
    """Add ``cleaned_tweet`` to a query with ``text`` and a unique ``seq``."""
    cleaned_expr = sql.strip_punctuation(sql.strip_noise("named_text"))
    return (
        f"SELECT *, {cleaned_expr} AS cleaned_tweet FROM ({with_emoji_names(source)})"
    )


def _apply_preceding_modifier(
    source: str, distance: int, decay: float, never_so_factor: str
) -> str:
    token = f"back{distance}"
    next_token = f"back{distance - 1}"
    return f"""
        SELECT * REPLACE (CASE
            WHEN {token}.base IS NOT NULL THEN valence
            WHEN {token}.kind = 'booster'
                THEN valence + if(valence < 0, -1, 1) * ({token}.weight + {token}.stress) * {decay}
            WHEN {token}.word = 'never' AND {next_token}.word IN ('so', 'this') THEN valence * {never_so_factor}
            WHEN {token}.kind = 'negator' THEN valence * {token}.weight
            ELSE valence END AS valence)
        FROM {source}"""


# These CTEs read ``cleaned`` (``seq``, ``cleaned_tweet``) and produce ``rated``, with one row per scored word.
_WORD_VALENCE_CTES = rf"""
    split AS (
        SELECT seq, unnest(ts) AS token, generate_subscripts(ts, 1)::INT AS position, lower(token) AS word,
               regexp_matches(token, '\p{{Lu}}') AND NOT regexp_matches(token, '\p{{Ll}}') AS loud
        FROM (SELECT seq, [t FOR t IN {sql.tokens('cleaned_tweet')} IF length(t) > 1] AS ts FROM cleaned)
    ),
    known AS (
        SELECT seq, position, {{
                   word: word, base: lexicon.valence, kind: kind, weight: weight,
                   stress: if(loud AND NOT bool_and(loud) OVER (PARTITION BY seq), 0.733, 0)::DOUBLE
               }} AS back0
        FROM split LEFT JOIN lexicon ON word = lexicon.token LEFT JOIN modifier_words ON word = term
    ),
    surrounded AS (
        SELECT *, back0.base + if(back0.base < 0, -1, 1) * back0.stress AS valence,
               lag(back0, 1) OVER w AS back1, lag(back0, 2) OVER w AS back2, lag(back0, 3) OVER w AS back3,
               lead(back0.word, 1) OVER w AS next1, lead(back0.word, 2) OVER w AS next2,
               min(position) FILTER (back0.word = 'but') OVER (PARTITION BY seq) AS first_but
        FROM known WINDOW w AS (PARTITION BY seq ORDER BY position)
        QUALIFY back0.base IS NOT NULL AND back0.kind IS DISTINCT FROM 'booster'
            AND (back0.word <> 'kind' OR next1 IS DISTINCT FROM 'of')
    ),
    one_back AS ({_apply_preceding_modifier('surrounded', 1, 1.0, 'back1.weight')}),
    two_back AS ({_apply_preceding_modifier('one_back', 2, 0.95, '1.5')}),
    rated AS ({_apply_preceding_modifier('two_back', 3, 0.9, '1.25')})"""


def with_score(source: str) -> str:
    """Add ``sentiment_score`` to a query with ``cleaned_tweet`` and a unique ``seq``."""
    return f"""
        WITH cleaned AS ({source}), {_WORD_VALENCE_CTES},
        spans AS (
            SELECT *, back3.word IS NOT NULL AND back3.base IS NULL AS has_context, [
                       back0.word || ' ' || next1 || ' ' || next2, back0.word || ' ' || next1,
                       back1.word || ' ' || back0.word, back2.word || ' ' || back1.word || ' ' || back0.word,
                       back2.word || ' ' || back1.word, back3.word || ' ' || back2.word || ' ' || back1.word,
                       back3.word || ' ' || back2.word
                   ] AS phrases
            FROM rated
        ),
        idioms AS (
            SELECT seq, position, arg_min(weight, place) FILTER (kind = 'idiom') AS idiom,
                   bool_or(kind = 'booster' AND place IN (5, 7)) AS hedged
            FROM (SELECT seq, position, unnest(phrases) AS term, unnest(range(1, 8)) AS place
                  FROM spans WHERE has_context)
            JOIN modifier_words USING (term) GROUP BY ALL
        ),
        sums AS (
            SELECT seq, sum(
                       (coalesce(idiom, valence) - if(hedged, 0.293, 0))
                       * if(back1.word = 'least' AND coalesce(back2.word, '') NOT IN ('at', 'very'), -0.74, 1)
                       * if(position < first_but, 0.5, if(position > first_but, 1.5, 1))
                       ORDER BY position) AS s
            FROM rated LEFT JOIN idioms USING (seq, position) GROUP BY seq
        )
        SELECT cleaned.*,
               if(cleaned_tweet IS NULL, NULL, coalesce(round(s / sqrt(s * s + 15), 4), 0) + 0.0)
                   AS sentiment_score
        FROM cleaned LEFT JOIN sums USING (seq)"""


def scored(source: str) -> str:
    """Add cleaned text and a sentiment score to a query with ``text`` and a unique ``seq``."""
    return with_score(with_cleaned_text(source))


def scored_mentions(source: str) -> str:
    """Build SQL that expands a posts query into one scored row per cashtag occurrence."""
    return f"SELECT *, unnest({sql.CASHTAGS}) AS ticker FROM ({scored(with_time_parts(source))})"


MESSAGE_DECODE = """
    SELECT seq, doc ->> 'text' AS text, doc ->> 'created_at' AS created_at, doc IS NOT NULL AS readable
    FROM (SELECT seq, if(try(json_type(line)) = 'OBJECT', line, NULL) AS doc
          FROM (SELECT DISTINCT seq, try(decode(value)) AS line FROM topic_messages))"""

POST_TIME_PARTS = (
    f"SELECT * EXCLUDE (created_at, text) FROM ({with_time_parts('FROM posts')})"
)

TICKER_MENTIONS = f"""
    SELECT seq, generate_subscripts(tags, 1)::INT AS position, unnest(tags) AS ticker
    FROM (SELECT seq, {sql.CASHTAGS} AS tags FROM posts)"""

EMOJI_TO_WORDS = f"""
    SELECT seq, named_text, len(names)::INT AS emoji_count FROM ({with_emoji_names('FROM posts')})"""

SOCIAL_TEXT_CLEAN = f"SELECT seq, {sql.strip_noise('text')} AS cleaned FROM posts"

STRIP_PUNCTUATION_DIGITS = (
    f"SELECT seq, {sql.strip_punctuation('text')} AS stripped FROM posts"
)

CLEAN_POST_TEXT = f"SELECT seq, cleaned_tweet FROM ({with_cleaned_text('FROM posts')})"

WORD_VALENCES = f"""
    WITH cleaned AS (FROM mentions), {_WORD_VALENCE_CTES}
    SELECT seq, position, back0.word AS word, valence FROM rated"""

POST_SENTIMENT = f"SELECT seq, sentiment_score FROM ({scored('FROM posts')})"

ENRICH_MESSAGES = f"SELECT {sql.STORE_COLUMNS} FROM ({scored_mentions(MESSAGE_DECODE)})"
