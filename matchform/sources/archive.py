"""The page archive: one row per fetch of a stat-site URL.

URLs look like ``<base>/league/<code>/<season>[/<group>]``,
``<base>/team/<title>/<season>`` (spaces in the title written ``%20``) and
``<base>/player/<id>``.  A URL may have been fetched several times; rows
equal in (url, fetched_at) are copies.  Failed fetches carry status 429 or
503 and no usable HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.columns import title_from_slug
from matchform.operators.rows import latest_per_key

# Host of the stat site whose pages the archive holds.
DEFAULT_BASE_URL = "https://xg.example.net"

_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/"
_KIND = _PATH + r"([^/?#]+)"
_LEAGUE = _PATH + r"league/([^/]+)/([0-9]+)(?:/([^/]+))?/?$"
_TEAM = _PATH + r"team/([^/]+)/([0-9]+)/?$"
_PLAYER = _PATH + r"player/([^/]+)/?$"

PAGE_KEY_COLUMNS = ["kind", "league", "season", "grp", "key"]


def _part(url: Column, pattern: str, group: int) -> Column:
    """A regex group of the URL, null when the URL does not match."""
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, group))


def page_keys(url: Column) -> list[Column]:
    """kind, league, season, grp and key of a URL, as columns in that order."""
    kind = F.nullif(F.regexp_extract(url, _KIND, 1), F.lit(""))
    league_code = _part(url, _LEAGUE, 1)
    league_season = _part(url, _LEAGUE, 2)
    team_slug = _part(url, _TEAM, 1)
    team_season = _part(url, _TEAM, 2)
    player_id = _part(url, _PLAYER, 1)
    season = F.coalesce(league_season, team_season).try_cast("int")
    key = F.coalesce(league_code, title_from_slug(team_slug), player_id)
    grp = F.nullif(_part(url, _LEAGUE, 3), F.lit(""))
    return [kind.alias("kind"), league_code.alias("league"), season.alias("season"),
            grp.alias("grp"), key.alias("key")]


def with_page_keys(df: DataFrame) -> DataFrame:
    return df.select(*df.columns, *page_keys(F.col("url")))


def ok_fetch() -> Column:
    """A fetch that returned a page: status 200 with HTML."""
    return (F.col("status") == 200) & F.col("html").isNotNull()


def of_kind(archive: DataFrame, kind: str | None) -> DataFrame:
    """Rows of one page kind; the prefix test is cheap and runs before any shuffle."""
    if kind is None:
        return archive
    return archive.where(F.col("url").rlike(_PATH + kind + "/"))


def latest_pages(archive: DataFrame, kind: str | None = None) -> DataFrame:
    """Each URL's latest successful fetch: url, fetched_at, html and the URL keys.

    Older fetches never stand in for a newer good one, and failed fetches
    never hide a good one.  The per-URL limit runs map-side before the
    exchange, so a URL fetched very often costs one row per map task.
    """
    ok = of_kind(archive, kind).where(ok_fetch()).select("url", "fetched_at", "html")
    return with_page_keys(latest_per_key(ok, ["url"], "fetched_at"))


def fetch_summary(archive: DataFrame, kind: str | None = None) -> DataFrame:
    """Per URL: fetch counts and the time and status of its latest fetch of any status.

    Only narrow columns are aggregated, never the HTML.
    """
    rows = of_kind(archive, kind).select("url", "fetched_at", "status",
                                         ok_fetch().alias("_ok"))
    return rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("_ok"), F.lit(1))).alias("ok_fetches"),
        F.max("fetched_at").alias("latest_fetched_at"),
        F.max_by("status", "fetched_at").alias("latest_status"),
    )
