"""Funnel step tests as Column expressions.

Ordered funnels treat each step as a LIKE fragment: step k is reached when the
path matches ``'%' s1 '%' ... '%' sk '%'``, where ``%`` is any text, ``_`` any one
character and every other character (backslash included) is literal.

A multi-``%`` LIKE is a backtracking regex, which is slow on long paths. Since
each prefix pattern is a chain of ``%``-separated fragments of fixed width, the
leftmost match of each fragment after the end of the previous one decides the
whole match, so the steps are matched by a chain of leftmost searches, linear
in the path length, and all prefixes are decided in one pass.

Timed funnels use whole tokens: t(s) is the latest time of an event whose token
equals s, and step k is reached when t(s1)..t(sk) exist and every consecutive gap,
in whole minutes truncated toward zero, lies in [0, max_gap].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickfunnel.functions.paths import last_seen, last_seen_in_text, path_pieces
from clickfunnel.functions.times import whole_minutes_between

DEFAULT_MAX_GAP_MINUTES = 30


def check_steps(steps: Sequence[str]) -> list[str]:
    """Validate a funnel step list given by a caller."""
    steps = list(steps)
    if not steps:
        raise ValueError("a funnel needs at least one step")
    for s in steps:
        if not isinstance(s, str) or s == "":
            raise ValueError(f"funnel steps must be non-empty strings, got {s!r}")
    return steps


def _fragments(step: str) -> list[str]:
    return [f for f in step.split("%") if f]


def fragment_regex(fragment: Column) -> Column:
    """Java regex matching ``fragment``, with ``_`` as any one character and all else literal."""
    escaped = F.regexp_replace(fragment, r"([^\p{Alnum}_\s])", r"\\$1")
    return F.concat(F.lit("(?s)"), F.replace(escaped, F.lit("_"), F.lit(".")))


def ordered_depth(events: Column, steps: Sequence[str] | Column) -> Column:
    """Largest k such that ``events`` matches the LIKE prefix pattern of step k.

    ``steps`` is a list, or a column of type ``array<string>``. Fragments are matched
    leftmost, each after the end of the previous match: literal ones with ``position``, one
    holding ``_`` with a regex search. The fragments are data of one expression, so
    its size does not depend on the number of steps.
    """
    if isinstance(steps, Column):
        frags = F.transform(steps, lambda s: F.filter(F.split(s, "%", -1), lambda f: f != F.lit("")))
    else:
        frags = F.array(*[F.array(*[F.lit(f) for f in _fragments(s)]).cast("array<string>") for s in check_steps(steps)])
    init = F.struct(F.lit(1).alias("pos"), F.lit(0).alias("depth"))

    def find(p: Column, f: Column) -> Column:
        # A position of 0 means not found, and stays. A regex search counts characters beyond the basic plane
        # twice, so it only tells the matched text; that text is then located like a literal fragment.
        match = F.regexp_substr(F.substr(events, p), fragment_regex(f))
        text = F.when(F.contains(f, F.lit("_")), match).otherwise(f)
        at = F.coalesce(F.position(text, events, p), F.lit(0))
        return F.when(p > 0, F.transform(F.array(at), lambda x: F.when(x > 0, x + F.length(f)).otherwise(0))[0]).otherwise(0)

    def merge(acc: Column, step_frags: Column) -> Column:
        after = F.aggregate(step_frags, acc["pos"], find)
        return F.transform(
            F.array(after), lambda p: F.struct(p.alias("pos"), (acc["depth"] + F.when(p > 0, 1).otherwise(0)).alias("depth"))
        )[0]

    return F.when(events.isNotNull(), F.aggregate(frags, init, merge)["depth"]).cast("int")


def _as_steps(steps: Sequence[str] | Column) -> Column:
    if isinstance(steps, Column):
        return steps
    return F.array(*[F.lit(s) for s in check_steps(steps)]).cast("array<string>")


def _as_gap(max_gap: int | Column) -> Column:
    return max_gap if isinstance(max_gap, Column) else F.lit(int(max_gap))


def step_times(timed: Column, steps: Sequence[str] | Column) -> Column:
    """``array<timestamp_ntz>``: the last-seen time of each step, null when absent."""
    return F.transform(_as_steps(steps), lambda s: last_seen(timed, s))


def step_times_from_text(text: Column, steps: Sequence[str] | Column) -> Column:
    """:func:`step_times` straight from timed path text, parsing only the step tokens' times."""
    steps_col = _as_steps(steps)
    # Split the text once and share the pieces among all steps.
    return F.transform(
        F.array(path_pieces(text)), lambda pieces: F.transform(steps_col, lambda s: last_seen_in_text(pieces, s))
    )[0]


def gap_minutes(earlier: Column, later: Column) -> Column:
    """Whole minutes from ``earlier`` to ``later``, truncated toward zero."""
    return whole_minutes_between(earlier, later)


def timed_depth_from_times(times: Column, max_gap: int | Column = DEFAULT_MAX_GAP_MINUTES) -> Column:
    """Number of leading steps passed, given each step's last-seen time."""
    gap_limit = _as_gap(max_gap)
    init = F.struct(
        F.lit(0).alias("depth"), F.lit(True).alias("alive"), F.lit(None).cast("timestamp_ntz").alias("prev")
    )

    def merge(acc: Column, cur: Column) -> Column:
        first = acc["depth"] == 0
        gap_ok = gap_minutes(acc["prev"], cur).between(F.lit(0), gap_limit)
        ok = acc["alive"] & cur.isNotNull() & (first | gap_ok)
        return F.when(ok, F.struct((acc["depth"] + 1).alias("depth"), F.lit(True).alias("alive"), cur.alias("prev"))).otherwise(
            F.struct(acc["depth"].alias("depth"), F.lit(False).alias("alive"), acc["prev"].alias("prev"))
        )

    return F.coalesce(F.aggregate(times, init, merge)["depth"], F.lit(0)).cast("int")


def timed_depth(
    timed: Column, steps: Sequence[str] | Column, max_gap: int | Column = DEFAULT_MAX_GAP_MINUTES
) -> Column:
    """Number of leading steps a timed path passes under the gap limit."""
    return timed_depth_from_times(step_times(timed, steps), max_gap)
