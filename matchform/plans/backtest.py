"""How the picks of past months turned out.

Every month of every league-season is replayed in one plan: rows carry the
date ``as_of`` on which the picks would have been made, and only what was
known then decides them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.columns import opponent_by_side, ratio, strict_sum
from matchform.operators.rows import first_n
from matchform.plans.fixtures import easiest_fixtures, fixtures_latest
from matchform.plans.players import appearances_latest, season_lines, shortlist_rule
from matchform.plans.team_form import team_form_by_matchday

SLICE = ["league", "season", "as_of"]


def month_starts(fixtures: DataFrame) -> DataFrame:
    """First days of months with played fixtures before and from then on, as ``as_of`` per league and season."""
    span = fixtures.where("is_result").groupBy("league", "season").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    first, last = (F.trunc(F.to_date(c), "month") for c in ("first", "last"))
    months = span.select("*", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    months = months.withColumn("as_of", F.col("month").cast("timestamp_ntz"))
    return months.where("first < as_of AND as_of <= last").select(*SLICE)


def teams_with_easy_fixtures(fixtures: DataFrame, matches: DataFrame, dates: DataFrame, teams: int, nulls: str, next_n: int = 6) -> DataFrame:
    """The ``teams`` best-placed teams of each league, season and date, from results before that date."""
    known = fixtures.join(dates, ["league", "season"]).withColumn("over", F.col("is_result") & (F.col("datetime") < F.col("as_of")))
    played = known.groupBy(*SLICE, "team").agg(F.count_if("over").alias("played"))
    form = team_form_by_matchday(matches).select("league", "season", "team", "match_seq", "defending_rating")
    ratings = (played.join(form, ["league", "season", "team"]).where("match_seq < played")
               .groupBy(*SLICE, F.col("team").alias("opponent")).agg(F.max_by("defending_rating", "match_seq").alias("rating")))
    ahead = first_n(known.where("NOT over"), [*SLICE, "team"], [F.col("datetime"), F.col("match_id")], next_n)
    ahead = ahead.withColumn("opponent", opponent_by_side("side", "home_team", "away_team")).join(ratings, [*SLICE, "opponent"], "left")
    outlook = ahead.groupBy(*SLICE, "team").agg(strict_sum("rating").alias("overall_opponent_defending_rating"))
    return easiest_fixtures(outlook, nulls, tuple(SLICE)).where(F.col("rank") <= teams).select(*SLICE, "team")


def shortlists(player_seasons: DataFrame, appearances: DataFrame, dates: DataFrame) -> DataFrame:
    """Players shortlisted on each date by their appearances before it, with what they did in the month after.

    Appearances are first summed by month, so each player's season meets
    the dates as a dozen rows, however long the log is.
    """
    stats = ["games", "xG", "xA"]
    keys = ["player_id", "league", "season"]
    monthly = appearances_latest(appearances).groupBy(*keys, F.trunc("date", "month").cast("timestamp_ntz").alias("month")).agg(
        F.count(F.lit(1)).alias("games"), *[F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in ("xG", "xA")])
    before, after = F.col("month") < F.col("as_of"), F.col("month") == F.col("as_of")
    then = monthly.join(dates, ["league", "season"]).groupBy(*keys, "as_of").agg(
        *[F.sum(F.when(before, F.col(c))).alias(c) for c in stats],
        F.sum(F.when(after, F.col("games"))).alias("next_games"), F.sum(F.when(after, F.col("xG") + F.col("xA"))).alias("next_xtotal"))
    clubs = season_lines(player_seasons).select(F.col("id").alias("player_id"), "league", "season", F.col("team_title").alias("team"))
    return then.where(shortlist_rule()).join(clubs, keys)


def fixture_picks_backtest(fixtures: DataFrame, matches: DataFrame, player_seasons: DataFrame, appearances: DataFrame,
                           teams: int = 6, nulls: str = "first") -> DataFrame:
    """Per league, season and month start: how many players the picks report would have named, and their xG + xA
    per appearance in the month that followed, next to the other shortlisted players of the league.

    A rate is null for a group that did not play in that month.  Later data
    never changes who is picked, except through the club of a season line.
    An opponent without form counts as a missing rating.
    """
    latest = fixtures_latest(fixtures)
    dates = month_starts(latest)
    easy = teams_with_easy_fixtures(latest, matches, dates, teams, nulls).withColumn("picked", F.lit(True))
    players = shortlists(player_seasons, appearances, dates).join(easy, [*SLICE, "team"], "left")
    picked, other = F.col("picked").isNotNull(), F.col("picked").isNull()
    rate = lambda group: ratio(F.sum(F.when(group, F.col("next_xtotal"))), F.sum(F.when(group, F.col("next_games"))))
    totals = players.groupBy(*SLICE).agg(F.count_if(picked).alias("picks"), F.count_if(other).alias("others"),
                                         rate(picked).alias("picks_rate"), rate(other).alias("others_rate"))
    return dates.join(totals, SLICE, "left").select(
        *SLICE, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("picks", "others")], "picks_rate", "others_rate")
