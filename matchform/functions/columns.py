"""Scalar and aggregate column helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: ColumnOrName) -> Column:
    """Sum that is null as soon as one summed value is null.

    Spark's ``sum`` skips nulls, which would report a misleading partial
    total; a strict total is only given when every input is known.
    """
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Division that gives null instead of failing on a zero denominator."""
    return F.try_divide(_col(numerator), _col(denominator))


def as_of_timestamp(as_of: str) -> Column:
    """The job's reference time as a naive timestamp literal."""
    return F.to_timestamp_ntz(F.lit(as_of))


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole days from ``earlier`` to ``later`` (calendar dates)."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier))).cast("bigint")


def opponent_by_side(side: ColumnOrName, home: ColumnOrName, away: ColumnOrName) -> Column:
    """The other side of a fixture: the home team when the team plays away."""
    return F.when(_col(side) == "a", _col(home)).otherwise(_col(away))


def opponent_by_name(team: ColumnOrName, h_team: ColumnOrName, a_team: ColumnOrName) -> Column:
    """Opponent in a match log row: the home team unless it is ``team``.

    A log does not say which side the player was on, so the current team
    is compared with the home side.  For a match at a former club neither
    side equals the team and the home side is reported.
    """
    same = F.coalesce(_col(h_team) == _col(team), F.lit(False))
    return F.when(same, _col(a_team)).otherwise(_col(h_team))


def team_slug(title: ColumnOrName) -> Column:
    """Team title as written in a team page URL: spaces as ``%20``, nothing else changed."""
    return F.replace(_col(title), F.lit(" "), F.lit("%20"))


def title_from_slug(slug: ColumnOrName) -> Column:
    """Inverse of :func:`team_slug`."""
    return F.replace(_col(slug), F.lit("%20"), F.lit(" "))


def x_total(xg: ColumnOrName = "xG", xa: ColumnOrName = "xA") -> Column:
    return _col(xg) + _col(xa)


def sorted_values(pairs: Column, value_field: str = "value") -> Column:
    """Values of an array of ``struct(order..., value)`` in ascending order.

    Used after ``collect_list(struct(order, value))`` to get a list in a
    defined order: ``collect_list`` alone has none after a shuffle.
    """
    return F.transform(F.array_sort(pairs), lambda s: s[value_field])


def rounded(c: ColumnOrName, digits: int = 6) -> Column:
    """Ratings are ranked after rounding, so float noise cannot reorder ties."""
    return F.round(_col(c), digits)
