"""Column expressions that take stored stat-site pages apart.

A page carries its data in ``<script>`` elements, each payload written
as ``JSON.parse('...')`` with ``\\xNN`` escapes.  Everything here is a
built-in Spark expression (regular expressions, ``locate``, JSON
functions), so page parsing runs inside whole-stage code generation
with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Either an HTML comment (running to its end, or to the end of the page when
# unterminated) or a script element: '<script' in any case, not followed by
# a word character, through its tag's '>' to the next '</script' and its '>'.
# Comments are matched so that scripts inside them can be discarded.
SCRIPT_OR_COMMENT = r"(?is)<!--.*?(?:-->|\z)|<script(?!\w)[^>]*>.*?</script[^>]*>"
# Body of one matched script element: the text between its two tags.
SCRIPT_BODY = r"(?is)^<script[^>]*>(.*)</script[^>]*>$"

# Script positions of each page kind that carry payloads.
PAYLOAD_POSITIONS = {"league": (2, 3), "team": (1, 3), "player": (4,)}
# The payload used for each table, by page kind.
LEAGUE_TEAMS_SCRIPT = 2
LEAGUE_PLAYERS_SCRIPT = 3
TEAM_FIXTURES_SCRIPT = 1
TEAM_ROSTER_SCRIPT = 3
PLAYER_MATCHES_SCRIPT = 4

# Reasons a payload cannot be used, in the order they are checked.
NO_SCRIPT = "no_script"
NO_DELIMITER = "no_delimiter"
BAD_ESCAPE = "bad_escape"
BAD_JSON = "bad_json"
# Reasons a decoded payload cannot be tabulated.
BAD_SHAPE = "bad_shape"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"
# A URL with no successful fetch.
FETCH_FAILED = "fetch_failed"

# The JSON reader refuses single values of over 20 million characters unless told otherwise.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def script_bodies(html: ColumnOrName) -> Column:
    """Array of script bodies in document order, empty bodies included.

    Scripts inside HTML comments are not counted, so a commented-out
    script does not shift the positions of the real ones.
    """
    matches = F.regexp_extract_all(_col(html), F.lit(SCRIPT_OR_COMMENT), 0)
    scripts = F.filter(matches, lambda m: ~m.startswith("<!--"))
    return F.transform(scripts, lambda s: F.regexp_extract(s, SCRIPT_BODY, 1))


def script_at(bodies: ColumnOrName, index: int | Column) -> Column:
    """Body at a 0-based position; null when the page has too few scripts."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.get(_col(bodies), idx)


def quoted_payload(body: ColumnOrName) -> Column:
    """Text between the first ``('`` and the first ``')`` after it, else null."""
    body = _col(body)
    start = F.locate("('", body)
    end = F.call_function("locate", F.lit("')"), body, start + 2)
    return F.when((start > 0) & (end > 0), F.substring(body, start + 2, end - start - 2))


def has_bad_escape(payload: ColumnOrName) -> Column:
    """True when some ``\\x`` is not followed by two hex digits."""
    return _col(payload).rlike(r"\\x(?![0-9A-Fa-f]{2})")


def unescape_payload(payload: ColumnOrName) -> Column:
    """Replace every ``\\xNN`` with the character of code point NN.

    Everything else, raw non-ASCII text included, is kept as it is.  The
    text is rewritten as a JSON string literal (other backslashes and
    quotes escaped, ``\\xNN`` turned into ``\\u00NN``) and decoded by the
    JSON reader, which keeps the work in the JVM.
    """
    p = _col(payload)
    p = F.regexp_replace(p, r"\\(?!x[0-9A-Fa-f]{2})", r"\\u005C")
    p = F.regexp_replace(p, '"', r"\\u0022")
    p = F.regexp_replace(p, r"\\x([0-9A-Fa-f]{2})", r"\\u00$1")
    literal = F.concat(F.lit('["'), p, F.lit('"]'))
    return F.from_json(literal, "array<string>", {"allowUnquotedControlChars": "true", **ANY_LENGTH})[0]


def is_json(text: ColumnOrName) -> Column:
    """True when the text is exactly one JSON value, of any length; keys may repeat.

    The reader stops at the end of a value, so text after it would pass.
    Set inside a list and inside an object, only a single value is valid.
    """
    text = _col(text)
    return (F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", ANY_LENGTH).isNotNull()
            & F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", ANY_LENGTH).isNotNull())


def quote_numbers(text: ColumnOrName) -> Column:
    """Valid JSON with every bare number set in quotes, so that parsing keeps it as written.

    Each match starts where the last one ended and skips whole strings, so
    digits inside them stay as they are.
    """
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    return F.regexp_replace(_col(text), rf'(?s)\G((?:{string}|[^"\d-])*+)(-?\d[\d.eE+-]*+)', '$1"$2"')


def payload_error(body: ColumnOrName, payload: ColumnOrName, decoded: ColumnOrName) -> Column:
    """First reason, in check order, that a script gives no usable JSON; null if none."""
    return (F.when(_col(body).isNull(), F.lit(NO_SCRIPT))
             .when(_col(payload).isNull(), F.lit(NO_DELIMITER))
             .when(has_bad_escape(payload), F.lit(BAD_ESCAPE))
             .when(~is_json(decoded), F.lit(BAD_JSON)))


def decode_bodies(df: DataFrame, body: str = "_body") -> DataFrame:
    """Add ``payload`` and ``error`` for the script body column ``body``, then drop it.

    Each costly step (delimiter search, unescaping, JSON check) is its own
    projection, so it runs once per row: Spark does not merge projections
    that would repeat a costly expression, while expressions repeated in
    conditional branches of one projection would be evaluated again.
    """
    keep = [c for c in df.columns if c != body]
    step = df.select(*keep, F.col(body).isNull().alias("_no_script"), quoted_payload(body).alias("_raw"))
    step = step.select(*keep, "_no_script", F.col("_raw").isNull().alias("_no_delim"),
                       has_bad_escape("_raw").alias("_bad_escape"), unescape_payload("_raw").alias("_text"))
    step = step.select(*keep, "_no_script", "_no_delim", "_bad_escape", "_text",
                       is_json("_text").alias("_json"))
    error = (F.when(F.col("_no_script"), F.lit(NO_SCRIPT))
              .when(F.col("_no_delim"), F.lit(NO_DELIMITER))
              .when(F.col("_bad_escape"), F.lit(BAD_ESCAPE))
              .when(~F.col("_json"), F.lit(BAD_JSON)))
    step = step.select(*keep, "_text", error.alias("error"))
    return step.select(*keep, F.when(F.col("error").isNull(), F.col("_text")).alias("payload"), "error")
