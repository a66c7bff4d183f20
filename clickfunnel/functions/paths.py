"""Session path encodings.

A plain path is the session's tokens joined by ``,``. A timed path is stored as
text ``[time,token],[time,token],...`` and handled in memory as
``ARRAY<STRUCT<event_ts: TIMESTAMP_NTZ, event: STRING>>``. The text form has no
escaping: a token holding ``,`` or ``]`` stays readable because a piece's time is
everything before its first ``,``, but a token holding ``],[`` cannot be told
apart from a piece border.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickfunnel.functions.fields import parse_full_time
from clickfunnel.functions.times import time_text

TIMED_EVENT_TYPE = "struct<event_ts:timestamp_ntz,event:string>"
TIMED_PATH_TYPE = f"array<{TIMED_EVENT_TYPE}>"

PATH_SEPARATOR = ","


def timed_event(ts: Column, event: Column) -> Column:
    """One element of a timed path."""
    return F.struct(ts.alias("event_ts"), event.alias("event"))


def sorted_events(timed: Column) -> Column:
    """Order a timed path by time, then token in code-point order."""
    return F.array_sort(timed)


def path_text(timed: Column) -> Column:
    """Plain path: the tokens of a timed path joined by ``,`` in array order."""
    return F.array_join(F.transform(timed, lambda e: e["event"]), PATH_SEPARATOR)


def encode_timed_path(timed: Column) -> Column:
    """Text form ``[yyyy-MM-dd HH:mm:ss,token],...`` of a timed path, in array order."""
    return F.array_join(
        F.transform(
            timed,
            lambda e: F.concat(
                F.lit("["), time_text(e["event_ts"]), F.lit(","), e["event"], F.lit("]")
            ),
        ),
        PATH_SEPARATOR,
    )


def path_pieces(text: Column) -> Column:
    """The ``time,token`` pieces of timed path text, in string order."""
    inner = F.regexp_replace(F.regexp_replace(text, r"\A\[", ""), r"\]\z", "")
    return F.split(inner, r"\],\[", -1)


def piece_token(p: Column) -> Column:
    """Token of a piece: everything after its first comma."""
    comma = F.instr(p, ",")
    return F.when(comma > 0, F.substr(p, comma + 1)).otherwise(F.lit(""))


def piece_time(p: Column) -> Column:
    """Time of a piece: the text before its first comma, fractions dropped, null when invalid."""
    comma = F.instr(p, ",")
    return parse_full_time(F.when(comma > 0, F.substring(p, F.lit(1), comma - 1)).otherwise(p))


def decode_timed_path(text: Column) -> Column:
    """Parse timed path text back into an array of (event_ts, event), one per piece.

    The first ``[`` and the last ``]`` are removed and the rest is split at every
    ``],[``. A piece's time is the text before its first ``,`` (fractions dropped,
    null when not a real date and time); its token is everything after that comma.
    """
    return F.transform(
        path_pieces(text), lambda p: F.struct(piece_time(p).alias("event_ts"), piece_token(p).alias("event"))
    )


def last_seen_in_text(text_pieces: Column, step: Column) -> Column:
    """Latest valid time of a piece whose token equals ``step``; only those pieces are parsed."""
    return F.array_max(F.transform(F.filter(text_pieces, lambda p: piece_token(p) == step), piece_time))


def last_seen(timed: Column, step: Column) -> Column:
    """Latest non-null time at which the path holds a token equal to ``step``."""
    return F.array_max(
        F.transform(F.filter(timed, lambda e: e["event"] == step), lambda e: e["event_ts"])
    )
