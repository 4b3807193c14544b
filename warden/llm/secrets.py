"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to password-like names, access key ids and long
hexadecimal strings. Beside them, every long unbroken run of letters, digits and
base64 signs is tested for randomness in its inferred encoding: a chi-squared
test of alphabet uniformity, a runs test and a serial-correlation test, combined
by Fisher's method. A random string passes them, an identifier or a path seldom.

How often "seldom" is, the texts tell themselves: some phrases of each, written
together like identifiers and paths, go through the same tests. For each length
class the strings reported are those above the lowest p-value at which such
phrases would make up no more than the share `false_share` of the reported ones.

Everything is a DataFrame expression. Positions count code points, ends are
exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warden.session import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
UNBROKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
# Assignments, and unbroken strings outside of them. Only assignments have a colon or an equals sign.
NAMED = r"(?<=(?i:password|passwd|secret|token|apikey|api_key))"
GIVEN = r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
OUTSIDE = rf"(?i:password|passwd|secret|token|api_?key){GIVEN}+|{UNBROKEN}(?!{NAMED}{GIVEN}{{6}})"
PHRASE = r"\b[A-Za-z]{2,}+(?:\x20[A-Za-z]{2,}+){2,9}+"
PHRASES = 4  # phrases of each text that are written together
SMALL = "abcdefghijklmnopqrstuvwxyz"
FEW_PHRASES = 100  # below this number of a length class they tell too little
STRICT_POWER = 10  # then strings with a p-value above 0.1 are reported

# Encodings, the first that fits: pattern, and the alphabet in the order of its values.
ENCODINGS = (
    (r"^[0-9]+$", "0123456789"),
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
P_BINS = 400  # tenths of a power of ten
SPAN_RUN = 256


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Every document's secrets: doc_id, base and random, each an array of (start, kind, end).

    `docs` needs doc_id and text. `kind` is an index into KINDS and the arrays
    are in order of start and kind. Random strings that overlap a known form are
    not repeated. A null text has none. Equal rows each give a row, and an empty
    table gives none. Where the table holds too few phrases to compare with, a
    string is reported if its combined p-value is above 0.1.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    value = F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2))
    assigned = F.filter(
        F.zip_with(_spans("text", ASSIGN, 0), value, lambda s, v: F.when(F.length(v) >= 6, s)), lambda s: s.isNotNull()
    )
    rows = rows.select(
        "doc_id",
        F.array_sort(F.concat(assigned, _spans("text", ACCESS, 1), _spans("text", HEX, 2))).alias("base"),
        _spans("text", OUTSIDE, 3).alias("unbroken"),
        F.regexp_extract_all("text", F.lit(OUTSIDE), F.lit(0)).alias("strings"),
        F.filter(_written_together(F.col("text")), lambda v: F.length(v) >= 20).alias("phrases"),
    )
    found = F.zip_with("unbroken", "strings", lambda s, v: F.struct(s.alias("span"), v.alias("string")))
    found = F.filter(found, lambda t: ~t["string"].rlike(f"[:=]|{ACCESS}|{HEX}"))
    tested = F.transform(found, lambda t: F.struct(
        t["span"].alias("span"), _length_class(t["string"]).alias("length_class"), _power(randomness(t["string"])).alias("power")))
    ordinary = F.transform("phrases", lambda v: F.struct(_length_class(v).alias("length_class"), _power(randomness(v)).alias("power")))
    rows = materialize(rows.select("doc_id", "base", tested.alias("tested"), ordinary.alias("ordinary")), "secret-spans")
    strings = rows.select(F.explode("tested").alias("t")).select("t.length_class", "t.power", F.lit(0).alias("ordinary"))
    phrases = rows.select(F.explode("ordinary").alias("t")).select("t.length_class", "t.power", F.lit(1).alias("ordinary"))
    limits = _reported_powers(strings.unionAll(phrases), false_share)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.create_map(F.lit(0), F.lit(0))
    random = F.filter("tested", lambda t: t["power"] <= F.coalesce(limit[t["length_class"]], F.lit(-1)))
    return rows.select("doc_id", "base", F.transform(random, lambda t: t["span"]).alias("random"))


def _written_together(text: Column) -> Column:
    """Some phrases of the text, from anywhere in it, joined like identifiers and paths."""

    def join(phrases: Column, pick: Column) -> Column:
        words = F.split(phrases[F.pmod(pick, F.size(phrases)).cast("int")], " ")
        words = F.slice(words, 1, 3 + F.pmod(F.shiftright(pick, 20), F.lit(8)).cast("int"))
        style = F.pmod(F.shiftright(pick, 40), F.lit(4))
        capitals = F.transform(words, lambda w: F.concat(F.translate(w.substr(1, 1), SMALL, SMALL.upper()), w.substr(F.lit(2), F.length(w))))
        path = F.when(style == 1, F.array_join(words, "_")).when(style == 2, F.array_join(words, "-")).otherwise(F.array_join(words, "/"))
        return F.when(style == 0, F.array_join(capitals, "")).otherwise(path)

    def some(phrases: Column) -> Column:
        picks = F.array(*[F.xxhash64(phrases[0], F.size(phrases), F.lit(i)) for i in range(PHRASES)])
        return F.when(F.size(phrases) > 0, F.transform(picks, lambda pick: join(phrases, pick)))

    return F.coalesce(_let(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)), some), F.array().cast("array<string>"))


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def _spans(text: str, pattern: str, kind: int) -> Column:
    """(start, kind, end) of the leftmost non-overlapping matches.

    What lies between the matches gives their positions. They are added up in
    runs of SPAN_RUN matches, for an array that grows with every match would be
    copied each time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(found, F.split(text, pattern, -1), lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size")))
    lengths = F.filter(lengths, lambda x: x["size"].isNotNull())
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + x["size"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def place_run(all_lengths: Column) -> Callable:
        def run(done: Column, first: Column) -> Column:
            start = F.struct(done["at"].alias("at"), none.alias("spans"))
            placed = F.aggregate(F.slice(all_lengths, first, SPAN_RUN), start, place)
            return _let(placed, lambda run: F.struct(
                run["at"].alias("at"), F.concat(done["runs"], F.array(run["spans"])).alias("runs")))

        return run

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,kind:int,end:int>>>").alias("runs"))
    placed = _let(lengths, lambda x: F.when(F.size(x) > 0, F.flatten(F.aggregate(
        F.sequence(F.lit(1), F.size(x), F.lit(SPAN_RUN)), begin, place_run(x))["runs"])))
    return F.coalesce(placed, none)


def _length_class(string: Column) -> Column:
    """Two classes for each doubling of the length."""
    return F.floor(F.log2(F.length(string).cast("double")) * 2).cast("int")


def _power(p: Column) -> Column:
    """How small a p-value is, in tenths of a power of ten."""
    return F.least(F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-300)))), F.lit(P_BINS)).cast("int")


def randomness(string: Column) -> Column:
    """Combined p-value of the three tests; small if the string is not random in its encoding."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(string.rlike(pattern), F.lit(letters)).otherwise(alphabet)

    def test(letters: Column) -> Column:
        codes = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), lambda c: F.instr(letters, c).cast("double"))
        return _let(codes, lambda c: _combined_p(c, F.length(letters).cast("double")))

    return _let(alphabet, test)


def _let(value: Column, then: Callable) -> Column:
    """then(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def _combined_p(codes: Column, letters: Column) -> Column:
    n = F.size(codes).cast("double")

    # The squares of the letter counts: the j-th equal letter in a row of the sorted codes adds 2 j - 1.
    start = F.struct(F.lit(-1.0).alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum"))

    def count(state: Column, code: Column) -> Column:
        run = F.when(state["last"] == code, state["run"] + 1).otherwise(1.0)
        return F.struct(code.alias("last"), run.alias("run"), (state["sum"] + 2 * run - 1).alias("sum"))

    # Neighbouring letters share a cell, so that a cell expects five or more letters where the length allows.
    cells = F.least(letters, F.greatest(F.floor(n / 5).cast("double"), F.lit(4.0)))
    counted = F.array_sort(F.transform(codes, lambda c: F.floor((c - 1) * cells / letters).cast("double")))
    chi = cells / n * F.aggregate(counted, start, count)["sum"] - n
    freedom = 9 * (cells - 1) / 2
    uniform = (F.pow(F.greatest(chi, F.lit(0.0)) / (cells - 1), F.lit(1 / 3)) - 1 + 1 / freedom) * F.sqrt(freedom)

    middle = (letters + 1) / 2
    high = F.size(F.filter(codes, lambda c: c > middle)).cast("double")
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    turns = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle)))
    expected = _let(high, lambda high: 2 * high * (n - high) / n)
    runs = _let(expected, lambda e: F.abs(turns - e) / F.sqrt(F.greatest(e * (e - 1) / (n - 1), F.lit(0.25))))

    variance = (letters * letters - 1) / 12
    serial = F.abs(F.aggregate(pairs, F.lit(0.0), lambda sum, p: sum + (p["a"] - middle) * (p["b"] - middle))) / (variance * F.sqrt(n - 1))

    both_tails = [F.least(_log_tail(z) + F.log(F.lit(2.0)), F.lit(0.0)) for z in (runs, serial)]
    half = -(_log_tail(uniform) + both_tails[0] + both_tails[1])  # half of Fisher's statistic, which has six degrees of freedom
    return _let(half, lambda half: F.exp(-half) * (1 + half + half * half / 2))


def _log_tail(z: Column) -> Column:
    """Logarithm of the upper tail of the normal distribution, by a logistic approximation."""
    z = F.greatest(F.least(z, F.lit(20.0)), F.lit(-20.0))
    return _let(z, lambda z: -F.log1p(F.exp(1.5976 * z + 0.070566 * z * z * z)))


def _reported_powers(tested: DataFrame, share: float) -> dict[int, int]:
    """For each length class the largest power (see _power) at which strings are reported.

    It is the largest one up to which ordinary phrases, if every string were one,
    would account for no more than `share` of the strings. It is read off a
    histogram of at most P_BINS bins for each of a few dozen classes.
    """
    phrases, strings = F.count_if(F.col("ordinary") == 1), F.count_if(F.col("ordinary") == 0)
    bins = tested.groupBy("length_class", "power").agg(phrases.alias("phrases"), strings.alias("strings"))
    whole = Window.partitionBy("length_class")
    upto = whole.orderBy("power")
    ranked = bins.select(
        "length_class", "power", F.sum("phrases").over(whole).alias("all"),
        ((F.sum("phrases").over(upto) + 1) / (F.sum("phrases").over(whole) + 1) * F.sum("strings").over(whole)).alias("false"),
        F.sum("strings").over(upto).alias("reported"))
    few = (F.col("all") < FEW_PHRASES) & (F.col("power") <= STRICT_POWER)
    enough = (F.col("all") >= FEW_PHRASES) & (F.col("false") <= share * F.col("reported"))
    limits = ranked.where(few | enough).groupBy("length_class").agg(F.max("power").alias("limit"))
    return {row["length_class"]: row["limit"] for row in limits.collect()}
