"""Finding secrets in texts with DataFrame functions alone.

Keys with a known shape are found by pattern. Others stand out by their
randomness: the Shannon entropy of a window that slides along every long
unbroken string, held against a limit for the string's character class.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYWORD = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNMENT = rf"({KEYWORD}){ASSIGNED}([A-Za-z0-9+/_.=-]+)"
MIN_ASSIGNED = 12
# A run of hexadecimal digits, or of capitals and digits after AKIA, is matched
# whole or not at all, so the least length can stand in the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}+"
HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{16,}+"
# Long unbroken strings. Assignments are matched along with them, so that what they hold isn't searched again.
LONG_STRING = (rf"{KEYWORD}{ASSIGNED}[A-Za-z0-9+/_.=-]+"
               rf"|(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{20,}}+(?:(?<={KEYWORD}){ASSIGNED}[A-Za-z0-9+/_.=-]+)?")
KNOWN_INSIDE = rf"{KEYWORD}{ASSIGNED}[A-Za-z0-9+/_.=-]{{{MIN_ASSIGNED},}}|{ACCESS_KEY}|{HEX_RUN}"

KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
# Long strings are cut into pieces, each with the beginning of the next, so that every window lies within one.
PIECE = 80
# Bits per character a window must reach, by the class of the whole string:
# random hexadecimal digits come to about 3.4, random letters and digits to about 4.
HEX_LIMIT, MIXED_LIMIT = 3.0, 3.8
# Strings that look random but are no secrets: UUIDs, dates and numbers with
# separators, words joined by hyphens or underscores, and published sample keys.
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[0-9+/_=-]+$|^[A-Za-z+/_=-]+$"
           r"|^([a-z]+[_-]){2,}+[a-z0-9]+$|example|sample|placeholder")
# A path looks random as a whole, so its long parts are judged one by one. A key in
# base64 can look like a path; it changes between small letters and others much more often.
PATH = r"(?i)^/?([a-z0-9.]{1,15}/){2}"
CHANGE = r"[a-z](?=[A-Z0-9])|[A-Z0-9](?=[a-z])"
KEY_CHANGES = 0.25

SPAN = "struct<start:bigint,place:int,end:bigint,kind:string>"
# Items of an array that are gone through at a time, and characters of a text's chunks.
SLICE, CHUNK = 256, 1000


def _held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once; within a lambda function it would be computed for every item."""
    return F.get(F.transform(F.array(value), lambda held: use(held)), 0)


def _scanned(items: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """Go through an array with a running position from 0, and collect what each step gives.

    ``step`` takes the position and an item and returns a struct of the next position ``at`` and
    an ``out`` of the type ``kind``. Appending copies an array, so results are
    collected in slices; the cost stays in proportion to the number of items.
    """
    def through(part: Column, start: Column) -> Column:
        def follow(state: Column, item: Column) -> Column:
            done = step(state["at"], item)
            return F.struct(done["at"].cast("bigint").alias("at"), F.array_append(state["out"], done["out"]).alias("out"))

        return F.aggregate(part, F.struct(start.alias("at"), F.expr(f"cast(array() as array<{kind}>)").alias("out")), follow)

    def collect(state: Column, number: Column) -> Column:
        return F.aggregate(F.array(through(F.slice(items, number * SLICE + 1, SLICE), state["at"])), state, lambda before, done: F.struct(
            done["at"].alias("at"), F.array_append(before["out"], done["out"]).alias("out")))

    slices = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / SLICE).cast("int"))
    empty = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr(f"cast(array() as array<array<{kind}>>)").alias("out"))
    return F.when(F.size(items) > 0, F.flatten(F.aggregate(slices, empty, collect, lambda state: state["out"]))).otherwise(
        F.expr(f"cast(array() as array<{kind}>)"))


def _located(text: Column, pattern: str, found: Column, kind: str) -> Column:
    """Every match with its start and end, from the lengths of the matches and of the text between them."""
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))

    def step(at: Column, part: Column) -> Column:
        start = at + F.length(part["gap"])
        end = start + F.length(part["match"])
        return F.struct(end.alias("at"), F.struct(
            F.struct(start.cast("bigint").alias("start"), F.lit(KINDS.index(kind)).alias("place"), end.cast("bigint").alias("end"), F.lit(kind).alias("kind")).alias("span"),
            part["match"].alias("value")).alias("out"))

    return _held(F.arrays_zip(between.alias("gap"), found.alias("match")), lambda parts: _scanned(parts, step, f"struct<span:{SPAN},value:string>"))


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of any ``window`` characters in a row.

    A string shorter than the window is one window. With counts c of each
    character among n, the entropy is log2(n) - sum(c * log2(c)) / n. Moving on by
    one character changes two counts, so only their two terms are renewed.
    """
    size = F.least(F.length(string), F.lit(window))

    def count(inside: Column, char: Column) -> Column:
        return F.length(inside) - F.length(F.replace(inside, char, F.lit("")))

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(state: Column, i: Column) -> Column:
        inside = string.substr(F.greatest(F.lit(1), i - window), F.least(i - 1, F.lit(window)))
        new = string.substr(i, F.lit(1))
        old = F.when(i > window, string.substr(i - window, F.lit(1))).otherwise("")
        n_old = F.when(old != "", count(inside, old)).otherwise(0)
        n_new = count(inside, new) - F.when(new == old, 1).otherwise(0)
        total = state["sum"] - term(n_old) + term(n_old - 1) + term(n_new + 1) - term(n_new)
        bits = F.when(i >= size, F.log2(size.cast("double")) - total / size).otherwise(0.0)
        return F.struct(total.alias("sum"), F.greatest(state["best"], bits).alias("best"))

    return F.aggregate(F.sequence(F.lit(1), F.length(string)),
                       F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best")), step, lambda state: state["best"])


def has_random_window(string: Column, limit: Column) -> Column:
    """Whether :func:`window_entropy` reaches a limit, for a string of any length in time proportional to it."""
    def extended(pieces: Column) -> Column:
        return F.transform(pieces, lambda piece, i: F.concat(piece, F.substring(F.coalesce(F.get(pieces, i + 1), F.lit("")), 1, WINDOW - 1)))

    whole = _held(F.regexp_extract_all(string, F.lit(f".{{1,{PIECE}}}"), F.lit(0)), extended)
    # The last piece can be shorter than a window; then the one before holds it.
    windows = F.filter(whole, lambda piece, i: (i == 0) | (F.length(piece) >= WINDOW))
    # Characters of n kinds have an entropy of log2(n) at most, which rules most pieces out. The first random one ends the search.
    return F.exists(windows, lambda piece: F.when(
        F.size(F.array_distinct(F.split(piece, ""))) < F.pow(F.lit(2.0), limit) - 0.01, False).otherwise(window_entropy(piece) >= limit))


def _random(string: Column) -> Column:
    def judged(part: Column) -> Column:
        limit = F.when(part.rlike("^[0-9a-f]+$") | part.rlike("^[0-9A-F]+$"), HEX_LIMIT).otherwise(MIXED_LIMIT)
        return F.when(part.rlike(ALLOWED), False).otherwise(has_random_window(part, limit))

    whole = F.array(string)
    long_parts = F.filter(F.split(string, "/"), lambda part: F.length(part) >= WINDOW)
    like_a_key = F.regexp_count(string, F.lit(CHANGE)) >= KEY_CHANGES * F.length(string)
    return F.exists(F.when(~string.rlike(PATH), whole).when(like_a_key, F.concat(long_parts, whole)).otherwise(long_parts), judged)


def secret_spans(docs: DataFrame, *, text_col: str = "text", into: str = "secret_spans") -> DataFrame:
    """Add the column ``into``: every secret found, as structs of start, end (exclusive) and kind, in text order.

    Positions count code points from 0. A null or empty text has no secrets.
    A random string that touches a secret found by pattern isn't reported again.
    An existing column of the name ``into`` is replaced. Rows are independent of each other,
    and the time for a text grows with its length, also if it is one unbroken string.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    # Each search is a column of its own, so that its result is computed once and used twice.
    names = {kind: f"__{into}_{kind}" for kind in KINDS}
    patterns = dict(zip(KINDS, (ASSIGNMENT, ACCESS_KEY, HEX_RUN, LONG_STRING)))
    found = docs.withColumns({names[kind]: F.regexp_extract_all(text, F.lit(patterns[kind]), F.lit(0)) for kind in KINDS})
    located = found.withColumns({names[kind]: _located(text, patterns[kind], F.col(names[kind]), kind) for kind in KINDS})
    assigned = F.filter(names["assign"], lambda hit: F.length(F.regexp_extract(hit["value"], ASSIGNMENT, 2)) >= MIN_ASSIGNED)
    unknown = F.filter(names["entropy"], lambda hit: hit["value"].rlike("^[A-Za-z0-9+/_=-]{20,}$") & ~hit["value"].rlike(KNOWN_INSIDE) & _random(hit["value"]))
    hits = F.concat(assigned, names["access"], names["hex"], unknown)
    return located.withColumn(into, F.array_sort(F.transform(hits, lambda hit: hit["span"]))).drop(*names.values())


def redacted(docs: DataFrame, *, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows with every secret in the text replaced by ``mark``; texts without one stay as they are.

    Secrets that overlap or touch are replaced by one mark if they overlap, else by one each.
    """
    spans, chunks, text = "__spans", "__chunks", F.col(f"`{text_col}`")

    def kept(start: Column, end: Column) -> Column:
        """A part of the text, taken from the chunks that hold it."""
        first = F.floor(start / CHUNK).cast("int")
        held = F.array_join(F.slice(F.col(chunks), first + 1, F.floor(end / CHUNK).cast("int") - first + 1), "")
        return held.substr((start - first * CHUNK + 1).cast("int"), (end - start).cast("int"))

    def step(at: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= at, F.struct(at.alias("start"), span["start"].alias("end")))
        return F.struct(F.greatest(at, span["end"]).alias("at"), gap.alias("out"))

    gaps = F.array_compact(_scanned(F.col(spans), step, "struct<start:bigint,end:bigint>"))
    last = F.array_max(F.transform(F.col(spans), lambda span: span["end"]))
    pieces = F.concat(F.transform(gaps, lambda gap: kept(gap["start"], gap["end"])), F.array(kept(last, F.length(text).cast("bigint"))))
    marked = secret_spans(docs, text_col=text_col, into=spans).withColumn(
        chunks, F.when(F.size(spans) > 0, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))))
    return marked.withColumn(text_col, F.when(F.size(spans) > 0, F.array_join(pieces, mark)).otherwise(text)).drop(spans, chunks)


def secret_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: secrets by kind, the digest of those found by pattern, and all spans as ``kind:start:end``."""
    found = secret_spans(docs.select(id_col, text_col), text_col=text_col, into="found")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select(id_col, *map(count, KINDS), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
