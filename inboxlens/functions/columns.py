"""Scalar column functions.

All of them are native Spark expressions, evaluated on executors inside
whole-stage code generation; none is a Python UDF.  Random functions take a
draw ``u`` in (0, 1) from :mod:`inboxlens.functions.draws`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxlens.functions import draws, vocab

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weighted_choice(u: Column, choices: Sequence[tuple[str, float]]) -> Column:
    """Pick a value by relative weight: ``u`` falls into cumulative intervals.

    With weights 10, 60, 15, 15 the intervals are [0, .1), [.1, .7), [.7, .85)
    and [.85, 1).  Compiled to a ``CASE`` chain, which stays in generated code.
    """
    total = float(sum(w for _, w in choices))
    scaled = u * F.lit(total)
    expr = None
    running = 0.0
    for value, weight in choices[:-1]:
        running += weight
        expr = (F.when(scaled < F.lit(running), F.lit(value)) if expr is None
                else expr.when(scaled < F.lit(running), F.lit(value)))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def uniform_int(u: Column, lo: int | Column, hi: int | Column) -> Column:
    """An integer from ``lo`` to ``hi``, both included."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.floor(u * (hi_c - lo_c + F.lit(1)))).cast("long")


def uniform_real(u: Column, lo: float, hi: float) -> Column:
    """A real in [lo, hi)."""
    return F.lit(float(lo)) + u * F.lit(float(hi - lo))


def uniform_choice(u: Column, values: Sequence[str] | Column) -> Column:
    """Pick uniformly from a literal list or from a per-row array column."""
    arr = values if isinstance(values, Column) else F.array(*[F.lit(v) for v in values])
    return F.get(arr, F.floor(u * F.size(arr)).cast("int"))


def log_scaled(x: Column | str, factor: Column | float) -> Column:
    """Natural log of ``x`` times ``factor``; null for ``x`` below 1."""
    x = _col(x)
    f = factor if isinstance(factor, Column) else F.lit(float(factor))
    return F.when(x >= 1, F.ln(x.cast("double")) * f)


def round_half_up(x: Column, digits: int = 0) -> Column:
    """Round half up with ``floor(x * 10^d + 0.5) / 10^d`` (same in every SQL engine)."""
    scale = float(10 ** digits)
    if digits == 0:
        return F.floor(x + F.lit(0.5))
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def offset_id(ordinal: Column | str, base: int) -> Column:
    """Sequential ids from ``base``."""
    return (_col(ordinal) + F.lit(base)).cast("long")


def child_id(parent: Column | str, ordinal: Column | str, scheme: str = "concat") -> Column:
    """Id of a child row: the digits of ``parent`` then those of ``ordinal``.

    With ``scheme="stride"`` the id is ``parent * 1000 + ordinal`` instead, which
    never collides for ordinals below 1000.  The cast fails under ANSI mode if
    the digits exceed the 64-bit range, rather than wrapping.
    """
    p, o = _col(parent), _col(ordinal)
    if scheme == "concat":
        return F.concat(p.cast("string"), o.cast("string")).cast("long")
    if scheme == "stride":
        return p * F.lit(1000) + o
    raise ValueError(f"unknown id scheme {scheme!r}")


def row_uuid(seed: int, *keys: Column | str) -> Column:
    """UUID-shaped id (version 4, variant 8-b) taken from the keyed md5 digest."""
    return uuid_from_digest(draws.key_digest(seed, "uuid", *keys))


def uuid_from_digest(h: Column) -> Column:
    """Lay a 32-digit hex digest out as a version-4 UUID string."""
    variant = F.get(F.array(*[F.lit(c) for c in "89ab"]),
                    (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def numbered_uuid(h: Column, number: Column) -> Column:
    """A version-4 UUID string: 15 digits of hex digest ``h``, then ``number`` (from 0, below 2**60) as it is.

    Ids of one digest differ exactly when their numbers do.  They share most of
    their digits with their neighbours, so stored ids compress well.
    """
    tail = F.lower(F.hex(number.cast("long") + F.lit(-(1 << 63))))  # the top bit makes the variant digit an 8
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 13, 3), F.lit("-"),
        F.substring(tail, 1, 4), F.lit("-"), F.substring(tail, 5, 12),
    )


def random_date_span(u_start: Column, u_length: Column, as_of: Column | str,
                     back_days: int = 730, min_days: int = 10, max_days: int = 90) -> tuple[Column, Column]:
    """A start up to ``back_days`` before ``as_of`` and an end 10 to 90 days later."""
    as_of_c = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    start = F.date_sub(as_of_c, uniform_int(u_start, 0, back_days).cast("int"))
    end = F.date_add(start, uniform_int(u_length, min_days, max_days).cast("int"))
    return start, end


def at_time(day: Column, hour: Column | int, minute: Column | int) -> Column:
    """The UTC instant ``hour:minute`` on ``day``, independent of the session zone."""
    h = hour if isinstance(hour, Column) else F.lit(hour)
    m = minute if isinstance(minute, Column) else F.lit(minute)
    seconds = F.unix_date(day).cast("long") * F.lit(86400) + h * F.lit(3600) + m * F.lit(60)
    return F.timestamp_seconds(seconds)


def utc_day(ts: Column | str, dtype: T.DataType | None = None) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone.

    Zone-less timestamps (``TIMESTAMP_NTZ``) are truncated as they are.
    """
    c = _col(ts)
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(c)
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def event_day(df, column: str = "event_date") -> Column:
    """UTC day of a timestamp column of ``df``, honouring its declared type."""
    return utc_day(column, df.schema[column].dataType)


def empty_map() -> Column:
    """A typed empty ``map<string,string>``."""
    return F.create_map().cast("map<string,string>")


def click_metadata(is_click: Column, target: Column, cta: Column) -> Column:
    """``{target, cta}`` for clicks, an empty map otherwise."""
    return F.when(is_click, F.create_map(F.lit("target"), target, F.lit("cta"), cta)).otherwise(empty_map())


def complaint_types(u: Column) -> Column:
    """A one-element array holding a weighted complaint type."""
    return F.array(weighted_choice(u, vocab.COMPLAINT_TYPES))


def template_label(u: Column) -> Column:
    """``Template 0`` to ``Template 19``, uniformly."""
    return F.concat(F.lit("Template "), F.floor(u * F.lit(vocab.N_TEMPLATES)).cast("string"))


def placeholder_text(kind: str, seed: int, *keys: Column | str, words: int | Column = 4) -> Column:
    """Placeholder text of a given kind, drawn from the keyed digest of ``keys``.

    Kinds: ``company``, ``job``, ``country``, ``city``, ``postcode``,
    ``sentence`` (``words`` words, capitalised, ending in a full stop) and
    ``url``.  Every kind but ``sentence`` reads all its picks from the lanes of
    one digest.
    """
    if kind == "sentence":
        return _sentence(seed, keys, words)
    return text_from_digest(kind, draws.key_digest(seed, kind, *keys))


def text_from_digest(kind: str, h: Column) -> Column:
    """Placeholder text of ``kind`` whose picks come from the lanes of hex digest ``h``."""
    def pick(values, lane):
        return uniform_choice(draws.lane_uniform(h, lane), values)

    if kind == "company":
        return F.concat_ws(" ", pick(vocab.NAME_STEMS, 0), pick(vocab.NAME_STEMS, 1), pick(vocab.NAME_SUFFIXES, 2))
    if kind == "job":
        return F.concat_ws(" ", pick(vocab.TITLE_LEVELS, 0), pick(vocab.TITLE_ROLES, 1))
    if kind == "country":
        return pick(vocab.COUNTRY_CODES, 0)
    if kind == "city":
        return pick(vocab.CITY_NAMES, 0)
    if kind == "postcode":
        return F.lpad(uniform_int(draws.lane_uniform(h, 0), 0, 99999).cast("string"), 5, "0")
    if kind == "url":
        return F.concat(F.lit("https://www."), pick(vocab.WORDS, 0), pick(vocab.NAME_STEMS, 1),
                        F.lit("."), pick(vocab.URL_TLDS, 2), F.lit("/"), pick(vocab.WORDS, 3))
    raise ValueError(f"unknown placeholder kind {kind!r}")


def _sentence(seed: int, keys, words: int | Column) -> Column:
    """``words`` words from the word list, one keyed draw per word, capitalised, with a full stop."""
    n = words if isinstance(words, Column) else F.lit(int(words))
    vocab_arr = F.array(*[F.lit(w) for w in vocab.WORDS])
    key_cols = [draws._key(k) for k in keys]
    tagged = F.concat_ws("|", F.lit(str(seed)), F.lit("sentence"), *key_cols)

    def word(i):
        u = draws.lane_uniform(F.md5(F.concat_ws("|", tagged, i.cast("string"))), 0)
        return F.get(vocab_arr, F.floor(u * F.lit(len(vocab.WORDS))).cast("int"))

    text = F.array_join(F.transform(F.sequence(F.lit(1), n), word), " ")
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 30), F.lit("."))


def strip_ws(c: Column | str) -> Column:
    """The text with leading and trailing white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def metadata_entry_col(column: Column | str, key: str) -> Column:
    """Value of ``key`` in a map column, null when the map is null or lacks it."""
    return F.try_element_at(_col(column), F.lit(key))
