"""Secrets in text: known formats, and tokens that pass a battery of randomness tests.

Everything here is a column expression, so the scan runs inside Spark's own row
processing and shuffles nothing but one small histogram.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationframe.llm.storage import materialize

# Known formats: kind, pattern, the group whose length counts, and its least length.
FORMATS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
# A hexadecimal run may be found by its least length at once: runs are always taken whole.
SHORTCUTS = {"hex": r"[0-9a-f]{24,}"}
RANDOM_KIND = "random"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# Encodings, tried in turn: pattern of the whole token and size of the alphabet.
ENCODINGS = (
    (r"^([0-9a-f]+|[0-9A-F]+)$", 16),
    (r"^([a-z]+|[A-Z]+)$", 26),
    (r"^[A-Z2-7]+$", 32),
    (r"^([a-z0-9]+|[A-Z0-9]+)$", 36),
    (r"", 64),
)
# Probability of one character of each class in ordinary words and identifiers.
WORD_MODEL = {"aeiou": 0.38 / 5, "bcdfghjklmnpqrstvwxyz": 0.60 / 21}
CAPITAL, DIGIT, SYMBOL = 0.01 / 26, 0.005 / 10, 0.005 / 4
# Standard deviations up to which a token still counts as random in each test.
MAX_DEVIATION = 3.5
FALSE_DISCOVERY_RATE = 0.001
MAX_EVIDENCE = 100
# Items that are summed together when matches are placed in a text.
SUMMED_BLOCK = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` mentions it in a loop."""
    return F.transform(F.array(value), use)[0]


def running_sums(sizes: Column) -> Column:
    """For each item of an array of integers, the sum of the items before it.

    Sums are taken over blocks first, so the work hardly grows faster than the array.
    """

    def total(values: Column, start: Column, end: Column) -> Column:
        places = F.when(end > start, F.sequence(start, end - 1)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(places, F.lit(0), lambda a, i: a + values[i])

    def sums(sizes: Column) -> Column:
        n = F.size(sizes)
        blocks = F.sequence(F.lit(0), (n / SUMMED_BLOCK).cast("int"))
        in_block = F.transform(
            blocks, lambda b: total(sizes, b * SUMMED_BLOCK, F.least(n, (b + 1) * SUMMED_BLOCK))
        )
        before = bound(in_block, lambda x: F.transform(blocks, lambda b: total(x, F.lit(0), b)))
        return bound(
            before,
            lambda x: F.transform(
                sizes,
                lambda _, i: x[(i / SUMMED_BLOCK).cast("int")] + total(sizes, i - i % SUMMED_BLOCK, i),
            ),
        )

    return bound(sizes, sums)


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost, non-overlapping matches as an array of (start, end, value).

    Positions count code points from 0, the end exclusive; ``value`` is the given group.
    They follow from the lengths of the matches and of the text between them.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.transform(F.split(text, pattern, -1), F.length)
    pieces = F.filter(
        F.arrays_zip(between.alias("gap"), F.transform(whole, F.length).alias("size"), value.alias("value")),
        lambda piece: piece["size"].isNotNull(),
    )

    def placed(pieces: Column) -> Column:
        before = running_sums(F.transform(pieces, lambda p: p["gap"] + p["size"]))
        return F.zip_with(
            pieces,
            before,
            lambda p, at: F.struct(
                (at + p["gap"]).alias("start"), (at + p["gap"] + p["size"]).alias("end"), p["value"].alias("value")
            ),
        )

    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), bound(pieces, placed)).otherwise(empty)


def _count(token: Column, characters: str) -> Column:
    """How many characters of ``token`` are among ``characters``."""
    return F.length(token) - F.length(F.translate(token, characters, ""))


def alphabet_size(token: Column) -> Column:
    """Size of the alphabet of the encoding that a token appears to use."""
    size = F.lit(ENCODINGS[-1][1])
    for pattern, n in reversed(ENCODINGS[:-1]):
        size = F.when(token.rlike(pattern), F.lit(n)).otherwise(size)
    return size


def evidence(token: Column) -> Column:
    """Log-likelihood ratio of a uniformly random token against one made like a word.

    Words reach a ratio of x or more with a probability of exp(-x) at most, so exp(-x) is a
    p-value. It can only get small for long tokens. A token in a single case is read as
    lower case. Plain numbers are no evidence.
    """
    one_case = token.rlike("^([^a-z]*|[^A-Z]*)$")
    read = F.when(one_case, F.lower(token)).otherwise(token)
    digits = _count(read, "0123456789")
    capitals = _count(read, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    in_words = {p: _count(read, letters) for letters, p in WORD_MODEL.items()}
    symbols = F.length(read) - digits - capitals - sum(in_words.values())
    as_word = digits * math.log(DIGIT) + capitals * math.log(CAPITAL) + symbols * math.log(SYMBOL)
    for p, n in in_words.items():
        as_word = as_word + n * math.log(p)
    ratio = -F.length(token) * F.log(alphabet_size(token).cast("double")) - as_word
    return F.when(digits == F.length(token), F.lit(0.0)).otherwise(ratio)


def looks_random(token: Column) -> Column:
    """True if a token passes all three tests for a uniformly random string.

    Chi-squared: its characters are spread evenly over the encoding's alphabet. Runs: digits
    and other characters alternate as often as chance has it. Serial correlation: a
    character does not tell the next.
    """
    n = F.length(token).cast("double")
    k = alphabet_size(token).cast("double")
    characters = F.split(token, "")
    squares = F.aggregate(
        F.array_distinct(characters),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)),
    )
    uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1))

    digits = _count(token, "0123456789").cast("double")
    others = n - digits
    runs = F.length(F.regexp_replace(F.regexp_replace(token, "[0-9]+", "0"), "[^0-9]+", "a"))
    mean_runs = 2 * digits * others / n + 1
    spread = (mean_runs - 1) * (mean_runs - 2) / (n - 1)
    off_runs = F.when(spread > 0, F.abs(runs - mean_runs) / F.sqrt(spread)).otherwise(F.lit(0.0))

    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda a, x: a + x) / n
    centred = bound(mean, lambda m: F.transform(codes, lambda x: x - m))

    def correlation(x: Column) -> Column:
        ahead = F.slice(x, F.lit(2), F.length(token))
        products = F.zip_with(F.slice(x, F.lit(1), F.length(token) - 1), ahead, lambda a, b: a * b)
        variance = F.aggregate(x, F.lit(0.0), lambda a, v: a + v * v)
        serial = F.aggregate(products, F.lit(0.0), lambda a, v: a + v)
        return F.when(variance > 0, F.abs(serial / variance) * F.sqrt(n)).otherwise(F.lit(math.inf))

    related = bound(centred, correlation)
    return (uneven <= MAX_DEVIATION) & (off_runs <= MAX_DEVIATION) & (related <= MAX_DEVIATION)


def least_evidence(histogram: dict[int, int], rate: float = FALSE_DISCOVERY_RATE) -> int:
    """Benjamini-Hochberg threshold over tokens counted by their evidence, rounded down.

    The smallest value x for which the tokens at x or above number at least
    exp(-x) * all / ``rate``; ``MAX_EVIDENCE`` + 1 if there is none.
    """
    total, above, least = sum(histogram.values()), 0, MAX_EVIDENCE + 1
    for x in sorted(histogram, reverse=True):
        above += histogram[x]
        if x > 0 and math.exp(-x) * total <= rate * above:
            least = x
    return least


def _at_least(spans: Column, length: int) -> Column:
    """The spans whose value has ``length`` characters or more."""
    return F.filter(spans, lambda s: F.length(s["value"]) >= length)


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of an array of (start, rank, kind, end), in that order."""
    return F.array_join(
        F.transform(
            F.array_sort(spans),
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Known formats are assignments of a password, token or key, cloud access keys and long
    hexadecimal runs. Besides these, any token of 20 or more characters counts that
    passes the randomness tests for its encoding and whose evidence against being a word
    holds at a false-discovery rate over all candidate tokens of the table.

    Returns a row per input row: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``n_random``, ``known`` and ``spans``. The last two list ``kind:start:end`` of the known
    formats and of all spans, by start and then kind; positions count code points.
    Empty and NULL texts have no spans. NULL and repeated ids are kept as they are; other
    columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    span_type = "array<struct<start:int,rank:int,kind:string,end:int>>"

    def as_spans(found: Column, rank: int, kind: str) -> Column:
        return F.transform(
            found,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")
            ),
        ).cast(span_type)

    known = {}
    for rank, (kind, pattern, group, least) in enumerate(FORMATS):
        found = located(text, SHORTCUTS.get(kind, pattern), group)
        known[kind] = as_spans(_at_least(found, least), rank, kind)
    tokens = F.transform(
        located(text, CANDIDATE),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.least(F.floor(evidence(s["value"])), F.lit(MAX_EVIDENCE)).cast("int").alias("evidence"),
            s["value"].alias("value"),
        ),
    )
    tested = F.transform(
        tokens,
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["evidence"].alias("evidence"),
            F.when(s["evidence"] > 0, looks_random(s["value"])).otherwise(F.lit(False)).alias("random"),
        ),
    )
    scanned = materialize(
        docs.select(F.col(id_col).alias("doc_id"), *(v.alias(k) for k, v in known.items()), tested.alias("tokens")),
        "secret-spans",
    )
    counted = scanned.select(F.explode("tokens.evidence").alias("x")).groupBy("x").count()
    least = least_evidence({r["x"]: r["count"] for r in counted.collect()})
    random = as_spans(
        F.filter("tokens", lambda s: s["random"] & (s["evidence"] >= least)), len(FORMATS), RANDOM_KIND
    )
    found = scanned.withColumn("random", random)
    kinds = [kind for kind, *_ in FORMATS]
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in [*kinds, RANDOM_KIND]),
        _joined(F.concat(*kinds)).alias("known"),
        _joined(F.concat(*kinds, RANDOM_KIND)).alias("spans"),
    )
