"""Column expressions shared by the jobs.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine order statuses of the store, in their enum order.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled", "failed",
                  "return_requested", "returned", "refunded")

# Namespace of the deterministic (version-5) external user ids.
USER_NAMESPACE = "cafebabe-1234-4abc-8def-c0ffeefeed01"

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text / status

def norm_text(c) -> Column:
    """Trimmed (white space incl. tabs) and lower-cased text; null stays null."""
    return F.lower(F.regexp_replace(col_(c), r"^\s+|\s+$", ""))


def norm_status(c) -> Column:
    """Normalised status if it is one of the nine order statuses, else null."""
    s = norm_text(c)
    return F.when(s.isin(*ORDER_STATUSES), s)


def status_or_pending(c) -> Column:
    """Normalised status, 'pending' when missing or not a known status."""
    return F.coalesce(norm_status(c), F.lit("pending"))


def status_ordinal(c) -> Column:
    """Position of a normalised status in the enum order (0-based), null if unknown."""
    return F.array_position(F.array(*[F.lit(s) for s in ORDER_STATUSES]), col_(c)) - 1


def clean_product_name(c) -> Column:
    """Trim, replace ' - ' by a space, then drop the registered and trademark signs."""
    trimmed = F.regexp_replace(col_(c), r"^\s+|\s+$", "")
    return F.replace(F.replace(F.replace(trimmed, F.lit(" - "), F.lit(" ")),
                               F.lit("®"), F.lit("")), F.lit("™"), F.lit(""))


def is_demo_name(c) -> Column:
    """First name, trimmed and lower-cased, starts with 'demo'."""
    return F.coalesce(norm_text(c).startswith("demo"), F.lit(False))


def zero_as_null(c) -> Column:
    """A price of 0 is shown as null."""
    c = col_(c)
    return F.when(c != 0, c)


# ------------------------------------------------------------------- time

def parse_created_at(c) -> Column:
    """Order creation text to a UTC timestamp.

    'YYYY-MM-DD HH:MM:SS[.ffffff]' is read as UTC; ISO text with 'T' and a 'Z'
    or +HH:MM offset is converted to UTC; empty or unparseable text is null.
    Independent of the session time zone.
    """
    c = col_(c)
    naive = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))
    iso = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.coalesce(naive, iso)


def utc_dow_sunday0(ts) -> Column:
    """Weekday of a timestamp in UTC, Sunday = 0 .. Saturday = 6."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY))
    return F.pmod(days + 4, F.lit(7)).cast("int")  # 1970-01-01 was a Thursday


def utc_dow_monday0(ts) -> Column:
    """Weekday of a timestamp in UTC, Monday = 0 .. Sunday = 6."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY))
    return F.pmod(days + 3, F.lit(7)).cast("int")


def utc_hour(ts) -> Column:
    """Hour of day of a timestamp in UTC."""
    secs = F.floor(F.unix_micros(col_(ts)) / F.lit(1_000_000))
    return F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def add_days(ts, days) -> Column:
    """Timestamp plus a whole number of days, exact to the microsecond."""
    return F.timestamp_micros(F.unix_micros(col_(ts)) + col_(days).cast("long") * MICROS_PER_DAY)


def catch_up(next_at, now, interval_days) -> Column:
    """Move a due time past ``now`` by whole intervals.

    next + max(1, floor((now - next) / interval) + 1) * interval, in exact
    microsecond arithmetic with floor division.
    """
    step = col_(interval_days).cast("long") * MICROS_PER_DAY
    nxt, nw = F.unix_micros(col_(next_at)), F.unix_micros(col_(now))
    k = F.greatest(F.lit(1).cast("long"), F.floor((nw - nxt) / step).cast("long") + 1)
    return F.timestamp_micros(nxt + k * step)


# ---------------------------------------------------------------- numbers

def safe_div(a, b) -> Column:
    """a / b as double, 0 when b is 0 or null."""
    return F.coalesce(F.try_divide(col_(a).cast("double"), col_(b).cast("double")), F.lit(0.0))


def half_up(c, digits: int = 0) -> Column:
    """Round half away from zero (Spark ``round``)."""
    return F.round(col_(c), digits)


def half_even(c, digits: int = 0) -> Column:
    """Round half to even (numpy rounding)."""
    return F.bround(col_(c), digits)


def pair_hash_score(user, product, a: int = 31, b: int = 17) -> Column:
    """((user * a + product * b) mod 100) / 100, the stand-in score of a pair."""
    return (F.pmod(col_(user) * a + col_(product) * b, F.lit(100)) / F.lit(100.0)).cast("double")


# ------------------------------------------------------------------- ids

def uuid5_of_id(c, namespace: str = USER_NAMESPACE) -> Column:
    """Name-based version-5 UUID of the decimal text of an integer id.

    sha1(namespace bytes || name bytes), first 16 bytes, version nibble 5,
    RFC 4122 variant bits; lower-case hex with hyphens.
    """
    ns = F.unhex(F.lit(namespace.replace("-", "")))
    h = F.sha1(F.concat(ns, F.encode(col_(c).cast("string"), "UTF-8")))
    variant = F.element_at(F.array(*[F.lit(x) for x in "89ab"]),
                           (F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
                            .bitwiseAND(3) + 1))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def parse_id_list(c) -> Column:
    """Text basket to an array of distinct longs.

    Accepts '[1,2]', '[1, 2]', a bare '7' and '[]'; null or unparseable text
    gives null, '[]' an empty array.
    """
    t = F.regexp_replace(col_(c), r"^\s+|\s+$", "")
    bracketed = F.when(t.rlike(r"^\[\s*\]$"), F.array().cast("array<bigint>")).when(
        t.rlike(r"^\[\s*-?\d+\s*(,\s*-?\d+\s*)*\]$"),
        F.transform(F.split(F.regexp_replace(t, r"[\[\]\s]", ""), ","),
                    lambda x: x.cast("bigint")))
    bare = F.when(t.rlike(r"^-?\d+$"), F.array(t.cast("bigint")))
    return F.array_distinct(F.coalesce(bracketed, bare))


def like_contains(name, term: str) -> Column:
    """Case-insensitive substring match where % and _ in ``term`` are wildcards."""
    return F.lower(col_(name)).like("%" + term.lower() + "%")


# ------------------------------------------------------------- price bands

# Keyword price bands of the catalog enrichment: (keywords, low, high), first match wins.
PRICE_BANDS = (
    (("salmon", "smoked"), 10.0, 15.0),
    (("peanut butter", "spread"), 6.0, 9.0),
    (("berries", "mixed"), 5.0, 7.0),
    (("yogurt", "yoghurt"), 4.0, 6.0),
    (("coconut water",), 3.0, 5.0),
    (("milk",), 3.0, 4.5),
    (("peach",), 2.0, 4.0),
    (("banana",), 1.0, 2.0),
    (("lemon",), 0.5, 1.5),
)
DEFAULT_PRICE_BAND = (2.0, 8.0)


def price_band(name) -> tuple[Column, Column]:
    """(low, high) price band from keywords of the lower-cased name."""
    n = F.lower(col_(name))
    low = high = None
    for words, lo, hi in PRICE_BANDS:
        cond = None
        for w in words:
            m = n.contains(w)
            cond = m if cond is None else (cond | m)
        if low is None:
            low, high = F.when(cond, F.lit(lo)), F.when(cond, F.lit(hi))
        else:
            low, high = low.when(cond, F.lit(lo)), high.when(cond, F.lit(hi))
    return (low.otherwise(F.lit(DEFAULT_PRICE_BAND[0])),
            high.otherwise(F.lit(DEFAULT_PRICE_BAND[1])))


def price_in_band(key, low, high) -> Column:
    """A price in [low, high], 2 decimals, fixed by the key's hash (same key, same price)."""
    frac = F.pmod(F.xxhash64(col_(key)), F.lit(10001)) / F.lit(10000.0)
    return F.round(col_(low) + (col_(high) - col_(low)) * frac, 2)


# ------------------------------------------------------------ evaluation

def dcg(top, actual) -> Column:
    """Sum of 1/log2(i+2) over 0-based positions of ``top`` whose item is in ``actual``."""
    return F.aggregate(
        F.transform(col_(top), lambda x, i: F.when(F.array_contains(col_(actual), x),
                                                   1.0 / F.log2(i + 2)).otherwise(0.0)),
        F.lit(0.0), lambda acc, v: acc + v)


def ideal_dcg(n) -> Column:
    """Sum of 1/log2(i+2) for i < n (0 when n <= 0)."""
    n = col_(n).cast("int")
    return F.when(n > 0, F.aggregate(F.transform(F.sequence(F.lit(0), n - 1),
                                                 lambda i: 1.0 / F.log2(i + 2)),
                                     F.lit(0.0), lambda acc, v: acc + v)).otherwise(F.lit(0.0))


FEEDBACK_SCHEMA = "struct<accepted: boolean, predicted_items: array<bigint>, accepted_items: array<bigint>>"


def parse_feedback(text) -> Column:
    """Feedback record as JSON text to (accepted, predicted_items, accepted_items).

    A missing ``accepted`` is false and missing lists are empty; unparseable
    text gives the same defaults.
    """
    rec = F.from_json(col_(text), FEEDBACK_SCHEMA)
    empty = F.array().cast("array<bigint>")
    return F.struct(F.coalesce(rec["accepted"], F.lit(False)).alias("accepted"),
                    F.coalesce(rec["predicted_items"], empty).alias("predicted_items"),
                    F.coalesce(rec["accepted_items"], empty).alias("accepted_items"))
