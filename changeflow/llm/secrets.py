"""Find secrets in texts with Spark's own functions.

Three patterns find assignments (``password = ...``), cloud access keys and long
hexadecimal runs.  Besides, every long string of key-like characters is scanned
with a sliding window: the Shannon entropy of the window follows from the counts
of its characters, which change by one character in and one out at each step.
Strings whose densest window exceeds the limit of their character class are
reported as ``entropy``, unless a pattern has found them already.  Windows that
touch a part explained by the allow-list do not count; the rest of the string does.

Positions are code points, ends are exclusive.  Null and empty texts have no
spans.  Repeated rows are scanned alike; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds found by pattern, in the order in which equal starts are listed.  The pattern,
#: the group whose length counts, and the least length of it.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = (*PATTERNS, "entropy")
WINDOW = 20
#: Strings worth a window scan: key characters, with a letter and a digit anywhere among them.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])"
             r"[A-Za-z0-9+/_=-]+")
#: Character classes: their alphabet and the window entropy, in bits, from which a string counts as random.
CLASSES = {"hex": ("0123456789abcdefABCDEF", 2.9),
           "key": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.8)}
#: Parts of a string that look random and are no secrets: whole segments between ``/`` and ``=`` that
#: hold a placeholder's word or one character eight times, or are a UUID; and names of folders.
ALLOWED = (r"(?<![^/=])(?i:[^/=]*(?:example|placeholder|sample|your[-_])[^/=]*"
           r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![^/=])|[^/=]*([^/=])\1{7}[^/=]*)"
           r"|/[a-z]+/[a-z]+/")


SPAN = "struct<start:int,nth:int,kind:string,end:int,value:string>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern whose ``group`` has ``least`` characters, as an array of ``SPAN``.

    Start positions follow from the lengths of the texts between matches.
    """
    every = F.lit(pattern)
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                           F.regexp_extract_all(text, every, F.lit(0)).alias("match"),
                           F.regexp_extract_all(text, every, F.lit(group)).alias("value"))
    none = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("nth"), F.lit(kind).alias("kind"),
                        end.alias("end"), x["value"].alias("value"))
        found = F.when(F.length(x["value"]) >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    spans = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(0.0)


def densest_window(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of ``window`` neighbouring characters of a string.

    The state holds the count of each character in the window and the sum of
    ``n * log2(n)`` over them; a step changes two counts.  Windows with a character
    outside the alphabet do not count.  Shorter strings give 0.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(alphabet)))
    # the outer lambda names the codes, so that they are found once and not for each character
    steps = F.get(F.transform(F.array(codes), lambda every: F.transform(every, lambda c, i: F.struct(
        c.alias("new"), F.when(i >= window, F.get(every, i - window)).otherwise(-1).alias("old"), i.alias("i")))), 0)
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(0.0).alias("best"))

    def step(state: Column, x: Column) -> Column:
        counts, new, old = state["counts"], x["new"], x["old"]
        came = F.get(counts, new)
        went = F.get(counts, F.greatest(old, F.lit(0)))
        total = F.when(new == old, state["sum"]).otherwise(
            state["sum"] + _weight(came + 1) - _weight(came)
            + F.when(old >= 0, _weight(went - 1) - _weight(went)).otherwise(0.0))
        moved = F.transform(counts, lambda n, j: n + (j == new).cast("int") - (j == old).cast("int"))
        others = F.get(counts, F.lit(0)) + (new == 0).cast("int") - (old == 0).cast("int")
        entropy = F.when((x["i"] >= window - 1) & (others == 0), F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(moved.alias("counts"), total.alias("sum"), F.greatest(state["best"], entropy).alias("best"))

    return F.aggregate(steps, start, step, lambda s: s["best"])


def _is_random(value: Column) -> Column:
    (hexes, hex_bits), (keys, key_bits) = CLASSES["hex"], CLASSES["key"]
    unexplained = F.regexp_replace(value, ALLOWED, " ")
    return F.when(value.rlike("^[0-9a-fA-F]+$"), densest_window(unexplained, hexes) >= hex_bits
                  ).otherwise(densest_window(unexplained, keys) >= key_bits)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``secret_spans`` (those and the random strings), ordered by start."""
    body = F.coalesce(F.col(text), F.lit(""))
    by_pattern = F.array_sort(F.concat(*[_spans(body, kind, *how) for kind, how in PATTERNS.items()]))
    found = docs.withColumn("pattern_spans", by_pattern)
    random = F.filter(_spans(body, "entropy", CANDIDATE, 0, WINDOW), lambda s: _is_random(s["value"]) & ~F.exists(
        F.col("pattern_spans"), lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"])))
    return found.withColumn("secret_spans", F.array_sort(F.concat("pattern_spans", random)))


def count_of(spans: Column | str, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column | str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch that ordered spans cover replaced by ``mark``."""
    def cut(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        part = F.concat(state["out"], F.substr(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(fresh, part).otherwise(state["out"]).alias("out"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                       lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))
    return F.when(F.size(spans) > 0, done).otherwise(text)
