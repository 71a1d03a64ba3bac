"""Search for credentials in texts, by known forms and by entropy."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms, in the order in which equal starts are listed. Of a match the group `value` needs `shortest` characters.
FORMS = {
    "assign": {
        "pattern": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "value": 2, "shortest": 6},
    "access": {"pattern": "AKIA[A-Z0-9]+", "value": 0, "shortest": 20},
    "hex": {"pattern": "[0-9a-f]{24,}", "value": 0, "shortest": 24},
}

# Characters of a window, and strings long enough to hold one.
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Character classes a candidate is told apart by, and the entropy in bits per character that a window of it must reach.
# Random windows of each class reach its limit in about 97 of 100 cases or more.
CLASSES = [("^[0-9]+$", 2.6), ("^[0-9A-F]+$|^[0-9a-f]+$", 3.0), ("^[0-9a-z]+$|^[0-9A-Z]+$", 3.48), ("", 3.63)]
# Longer strings are searched in pieces of so many characters, each with the start of the next.
PIECE = 64
# Strings that look random and are not secret: words without digits, runs of the alphabet, placeholders,
# the checksums that package files list, and paths whose parts are words or numbers.
ALLOWED = ["^[^0-9]*$", "(?i)abcdefgh|01234567|12345678", "(?i)example|sample|dummy|placeholder|xxxx",
           "^sha(256|384|512)-"]
PATH_PART = "^[A-Za-z]*[0-9]{0,4}$|^[0-9]{1,8}$"


def _matches(text: Column, pattern: str, value: int = 0) -> Column:
    """All leftmost matches of a pattern that needs at least one character: (start, end, size of group ``value``).

    Positions are code points. The text between matches gives the starts.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value))
    gaps = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,size:int>>")
    parts = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), values.alias("value"))
    # the piece after the last match has none of its own
    parts = F.filter(parts, lambda p: p["whole"].isNotNull())
    found = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda seen, p: F.struct(
            (seen["at"] + F.length(p["gap"]) + F.length(p["whole"])).alias("at"),
            F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + F.length(p["gap"])).alias("start"),
                (seen["at"] + F.length(p["gap"]) + F.length(p["whole"])).alias("end"),
                F.length(p["value"]).alias("size")))).alias("spans")),
        lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def top_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    With c(x) characters x in a window, its entropy is log2(window) minus the
    sum of c(x) log2 c(x) over ``window``. Moving the window by one character changes
    only the counts of the character that enters and the one that leaves, so
    the sum is carried from window to window.
    """
    weight = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)))

    def share(at: Column, first: Column, size: Column) -> Column:
        """What one more character like that at ``at`` makes of the sum over the window from ``first``."""
        char, span = F.substring(text, at, F.lit(1)), F.substring(text, first, size)
        count = F.length(span) - F.length(F.replace(span, char, F.lit("")))
        return F.get(weight, count) - F.get(weight, count - 1)

    def change(i: Column) -> Column:
        first = F.greatest(i - (window - 1), F.lit(1))
        leaving = i - window
        return share(i, first, i - first + 1) - F.when(
            leaving > 0, share(leaving, leaving, F.lit(window))).otherwise(F.lit(0.0))

    changes = F.transform(F.sequence(F.lit(1), F.length(text)), change)
    lowest = F.aggregate(
        changes, F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("low")),
        lambda s, d: F.struct((s["n"] + 1).alias("n"), (s["sum"] + d).alias("sum"),
                              F.when(s["n"] + 1 >= window, F.least(s["low"], s["sum"] + d)).otherwise(s["low"]).alias("low")),
        lambda s: s["low"])
    return F.lit(math.log2(window)) - lowest / window


def _pieces(text: Column) -> Column:
    """A string in pieces that together hold all of its windows, so that the search takes linear time."""
    cut = F.split(text, rf"(?<=\G.{{{PIECE}}})")
    pieces = F.transform(cut, lambda piece, i: F.concat(
        piece, F.coalesce(F.left(F.get(cut, i + 1), F.lit(WINDOW - 1)), F.lit(""))))
    return F.filter(pieces, lambda piece: F.length(piece) >= WINDOW)


def _looks_random(text: Column) -> Column:
    needed = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        needed = F.when(text.rlike(pattern), F.lit(bits)).otherwise(needed)
    allowed = F.forall(F.split(text, "[/_=-]+"), _is_word)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    return ~allowed & F.exists(_pieces(text), lambda piece: top_entropy(piece) >= needed)


def _is_word(part: Column) -> Column:
    return part.rlike(PATH_PART)


def _random_looking(text: Column) -> Column:
    """Whether a string looks random, or what is left of it without the words and numbers it names its value by."""
    value = F.array_join(F.filter(F.split(text, "[/_=-]+"), lambda part: ~_is_word(part)), "")
    return _looks_random(text) | ((F.length(value) >= WINDOW) & (value != text) & _looks_random(value))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``secrets``, an array of (start, order, kind, end) sorted by start.

    Kinds are ``assign`` (a value given to a password, secret, token or API key),
    ``access`` (cloud access key ids), ``hex`` (long hexadecimal strings) and
    ``entropy``: other strings in which some window of 20 characters is as random
    as its character class allows, unless an allow-list knows their form. Words and
    numbers around such a value, as in a path, do not hide it. Strings
    that overlap a known form are not listed again. Positions are code points,
    ``end`` exclusive; matches of one kind are leftmost and do not overlap. Null and
    empty texts hold no secrets; repeated rows and rows without a doc_id are
    scanned like any other. Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = list(FORMS)
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", *(_matches(F.col("text"), f["pattern"], f["value"]).alias(k) for k, f in FORMS.items()),
        _matches(F.col("text"), CANDIDATE).alias("candidates"))

    def spans(column: Column, order: int, kind: str) -> Column:
        return F.transform(column, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    def long_enough(kind: str) -> Column:
        return F.filter(kind, lambda m: m["size"] >= FORMS[kind]["shortest"])

    known = F.concat(*(spans(long_enough(k), i, k) for i, k in enumerate(kinds)))
    rows = rows.select("doc_id", "text", known.alias("known"), "candidates")
    fresh = F.filter("candidates", lambda c: ~F.exists(
        "known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])) & _random_looking(
            F.substring(F.col("text"), c["start"] + 1, c["end"] - c["start"])))
    return rows.select("doc_id", F.array_sort(F.concat("known", spans(fresh, len(kinds), "entropy"))).alias("secrets"))


def listed(secrets: Column) -> Column:
    """Secrets as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
