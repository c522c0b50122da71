"""Credentials in texts: known forms, and strings that a battery of randomness tests can't tell from noise."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank.llm.common import running_spans

#: Known forms: kind, pattern, the group that must have a least length, and that length.
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
]
#: Strings that may be random: long, with a digit and a letter.
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
LETTERS, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Alphabets of encodings, narrowest first.
ENCODINGS = [
    DIGITS + "abcdef",
    DIGITS + "ABCDEF",
    LETTERS + "234567",
    DIGITS + LETTERS,
    DIGITS + LETTERS.lower(),
    LETTERS + LETTERS.lower() + DIGITS + "+/",
]
#: A test rejects randomness beyond this many standard deviations.
DEVIATIONS = 3.0
FALSE_DISCOVERIES = 0.05
#: Strings compete with others of similar length: below 32 characters, below 64, and longer.
LENGTH_CLASSES = [32, 64]

#: What one character costs in names, paths and numbers, in bits: letters by how common they are, digits, separators.
ORDINARY_BITS = {"etaoin": 3.55, "shrdlu": 4.35, "cmfwypg": 5.5, "bvk": 6.5, "jxqz": 8.0, DIGITS: 3.33, "+/": 2.0}
#: Neighbours in such text are mostly of one kind (small letter, capital, digit, separator): bits for staying, for changing.
SAME_KIND_BITS, NEW_KIND_BITS = 0.42, 3.6
KINDS = "[a-z]+|[A-Z]+|[0-9]+|[+/]+"

SPAN = "struct<start:long,rank:int,end:long,kind:string,value:string>"


def _find(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches of ``pattern`` whose ``group`` has at least ``least`` characters."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1), whole, value)
    steps = F.transform(
        F.filter(parts, lambda p: p["1"].isNotNull()),
        lambda p: F.struct(
            F.char_length(p["0"]).cast("long").alias("gap"), F.char_length(p["1"]).cast("long").alias("size"), p["2"].alias("value")
        ),
    )
    spans = running_spans(
        steps,
        SPAN,
        lambda step, start, end: F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), step["value"].alias("value")
        ),
    )
    kept = F.filter(spans, lambda s: F.char_length(s["value"]) >= least)
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast(f"array<{SPAN}>"))


def _alphabet(value: Column) -> Column:
    """The alphabet of the narrowest encoding that ``value`` fits."""
    chosen = F.lit(ENCODINGS[-1])
    for alphabet in reversed(ENCODINGS[:-1]):
        chosen = F.when(F.translate(value, alphabet, "") == "", F.lit(alphabet)).otherwise(chosen)
    return chosen


def _ordinary_bits(value: Column) -> Column:
    """Bits that ``value`` takes as ordinary text: its characters, and the changes between kinds of characters."""
    small, size = F.lower(value), F.char_length(value)
    characters = [(size - F.char_length(F.translate(small, letters, ""))) * bits for letters, bits in ORDINARY_BITS.items()]
    stretches = F.size(F.regexp_extract_all(value, F.lit(KINDS), F.lit(0)))
    return reduce(Column.__add__, characters) + (stretches - 1) * NEW_KIND_BITS + (size - stretches) * SAME_KIND_BITS


def _sum(values: Column, each) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + each(v))


def _tested(candidates: Column) -> Column:
    """``candidates`` that pass for random, each with ``p``, the chance that a text of its length does so."""
    plain = F.transform(candidates, lambda s: F.struct(s.alias("span"), F.translate(s["value"], "-_", "+/").alias("value")))
    coded = F.transform(
        plain,
        lambda s: F.struct(
            s["span"].alias("span"), s["value"].alias("value"), _alphabet(s["value"]).alias("alphabet"), _ordinary_bits(s["value"]).alias("bits")
        ),
    )
    counted = F.transform(
        coded,
        lambda s: F.struct(
            s["span"].alias("span"),
            s["bits"].alias("bits"),
            F.char_length(s["value"]).cast("double").alias("n"),
            F.char_length(s["alphabet"]).cast("double").alias("a"),
            F.transform(
                F.split(s["alphabet"], ""), lambda c: (F.char_length(s["value"]) - F.char_length(F.replace(s["value"], c, F.lit("")))).cast("double")
            ).alias("counts"),
            F.transform(F.split(s["value"], ""), lambda c: F.instr(s["alphabet"], c).cast("double")).alias("codes"),
        ),
    )
    paired = F.transform(
        counted,
        lambda s: F.struct(
            *[s[c].alias(c) for c in ("span", "bits", "n", "a")],
            _sum(s["counts"], lambda c: c * c).alias("squares"),
            _sum(s["codes"], lambda c: F.when(c > s["a"] / 2, 1.0).otherwise(0.0)).alias("high"),
            ((s["a"] + 1) / 2).alias("mid"),
            F.zip_with(F.slice(s["codes"], F.lit(1), F.size(s["codes"]) - 1), F.slice(s["codes"], F.lit(2), F.size(s["codes"]) - 1),
                       lambda x, y: F.struct(x.alias("x"), y.alias("y"))).alias("pairs"),
        ),
    )
    measured = F.transform(
        paired,
        lambda s: F.struct(
            *[s[c].alias(c) for c in ("span", "bits", "n", "a", "squares", "high")],
            (1 + _sum(s["pairs"], lambda p: F.when((p["x"] > s["a"] / 2) != (p["y"] > s["a"] / 2), 1.0).otherwise(0.0))).alias("runs"),
            (1 + 2 * s["high"] * (s["n"] - s["high"]) / s["n"]).alias("expected_runs"),
            (_sum(s["pairs"], lambda p: (p["x"] - s["mid"]) * (p["y"] - s["mid"])) / ((s["a"] * s["a"] - 1) / 12)).alias("serial"),
        ),
    )

    def deviations(s: Column) -> list[Column]:
        uniform = (s["a"] / s["n"] * s["squares"] - s["n"] - (s["a"] - 1)) / F.sqrt(2 * (s["a"] - 1))
        spread = (s["expected_runs"] - 1) * (s["expected_runs"] - 2) / (s["n"] - 1)
        runs = F.abs(s["runs"] - s["expected_runs"]) / F.sqrt(F.greatest(spread, F.lit(0.25)))
        return [uniform, runs, F.abs(s["serial"]) / F.sqrt(s["n"] - 1)]

    def chance(s: Column) -> Column:
        # Ordinary text is this many times less likely to give the string than noise is, which bounds the chance.
        return F.least(F.lit(1.0), F.pow(F.lit(2.0), s["n"] * F.log2(s["a"]) - s["bits"]))

    scored = F.transform(
        measured,
        lambda s: F.struct(
            s["span"].alias("span"),
            s["n"].alias("n"),
            F.when(reduce(Column.__and__, [d <= DEVIATIONS for d in deviations(s)]), chance(s)).otherwise(1.0).alias("p"),
        ),
    )
    return scored


def _discoveries(scored: Column) -> Column:
    """Spans kept by the Benjamini-Hochberg rule among the candidates of one text that have a similar length."""

    def length_class(n: Column) -> Column:
        return sum(((n >= bound).cast("int") for bound in LENGTH_CLASSES), F.lit(0))

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.lit(len(LENGTH_CLASSES))),
            lambda one: _discoveries_of_class(F.filter(scored, lambda s: length_class(s["n"]) == one)),
        )
    )


def _discoveries_of_class(scored: Column) -> Column:
    ranked = F.transform(
        F.array_sort(F.transform(scored, lambda s: s["p"])), lambda p, i: F.struct(p.alias("p"), (i + 1).alias("i"))
    )
    joined = F.transform(F.array(F.struct(scored.alias("scored"), ranked.alias("ranked"))), lambda b: F.struct(
        b["scored"].alias("scored"),
        F.aggregate(
            b["ranked"],
            F.lit(-1.0),
            lambda limit, r: F.when(r["p"] <= r["i"] * FALSE_DISCOVERIES / F.size(b["ranked"]), r["p"]).otherwise(limit),
        ).alias("limit"),
    ))
    kept = F.transform(joined, lambda b: F.filter(b["scored"], lambda s: s["p"] <= b["limit"]))
    return F.transform(F.flatten(kept), lambda s: s["span"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) per row of ``docs``; each span is (start, rank, end, kind, value), in order of start.

    Places count characters of the whole text from 0, the end excluded. Kinds are ``assign`` (a value given
    to a password, secret, token or key), ``access`` (cloud access key ids), ``hex`` (long hexadecimal
    strings) and ``random``. A string is ``random`` when, in the encoding it seems to use, its characters
    are uniform (chi-squared), don't clump (runs) and don't follow each other (serial correlation), and
    names, paths or numbers would so seldom give such a string that at most 5 % of the finds of similar length
    in a text are expected to be false. NULL is the empty text.
    """
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")
    known = [_find(text, rank, *form) for rank, form in enumerate(FORMS)]
    candidates = F.filter(
        _find(text, len(FORMS), "random", CANDIDATE, 0, 20), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
    )
    found = read.select("id", F.concat(*known).alias("known"), candidates.alias("candidates"))
    tested = found.select("id", "known", F.when(F.size("candidates") > 0, _tested(F.col("candidates"))).alias("scored"))
    random = F.when(F.col("scored").isNotNull(), _discoveries(F.col("scored"))).otherwise(F.array().cast(f"array<{SPAN}>"))
    return tested.select(F.col("id").alias(id_col), F.array_sort(F.concat("known", random)).alias("spans"))


def secrets_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per kind, and all spans as ``kind:start:end`` with a digest of the known forms."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind, *_ in FORMS]
    return found.select(id_col, *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
