"""Secret scans: known credential shapes, and stretches of high entropy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYWORDS = "(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
#: Known shapes in order of report. Group 1 is the match, group 2 the part that must
#: have the given length; shorter matches are dropped, but still use up their text.
KNOWN = {
    "assign": (rf"""({_KEYWORDS}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 6),
    "access": (r"((AKIA[A-Z0-9]+))", 20),
    "hex": (r"(([0-9a-f]+))", 24),
}
#: Strings that the entropy scan looks at: long enough for one window.
WINDOW = 20
CANDIDATE = r"(([A-Za-z0-9+/_=-]{20,}))"
#: Bits a character that a window must reach, by the widest class of character in
#: it: digits, hexadecimal letters, other letters, separators.
LIMITS = (9.0, 3.0, 3.7, 3.9)
#: Strings that are no secrets: words and identifiers, whose parts between separators
#: are letters in one case or capitalised, and numbers, ranges and dates.
SEPARATORS = "[_/=+-]+"
WORD_PART = "^(?:[A-Z]?[a-z]*|[A-Z]+)$"
NUMBERS = "^[0-9_/=+-]+$"
#: Letters and digits between separators that hold a placeholder word.
PLACEHOLDER = (
    r"(?<![A-Za-z0-9])(([A-Za-z0-9]*?(?i:example|sample|dummy|placeholder|xxxxxx|0123456789|abcdefghij)[A-Za-z0-9]*))"
)
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def matches(text: Column, pattern: str, least: int, kind: str) -> Column:
    """Leftmost non-overlapping matches as an array of ``start, rank, end, kind, value``.

    Positions are code points. The text between matches gives them: splitting by
    the pattern leaves exactly the gaps, so both lists together add up to the text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    gaps = F.split(text, pattern)
    rank = [*KNOWN, "entropy"].index(kind)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gaps"])
        end = start + F.coalesce(F.length(pair["found"]), F.lit(0))
        long = F.length(F.regexp_extract(pair["found"], pattern, 2)) >= least
        new = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["found"].alias("value")
        )
        return F.struct(
            end.alias("at"), F.when(long, F.concat(state["spans"], F.array(new))).otherwise(state["spans"]).alias("spans")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    pairs = F.arrays_zip(gaps.alias("gaps"), found.alias("found"))
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step, lambda state: state["spans"])).otherwise(none)


def rest(candidate: Column, holes: Column) -> Column:
    """What is left of a candidate without ``holes``, spans by start: the pieces that hold a window."""
    none = F.array().cast(f"array<{SPAN}>")
    place = lambda start, end: F.struct(start.alias("start"), end.alias("end"))

    def step(state: Column, hole: Column) -> Column:
        size = hole["start"] - state["at"]
        piece = F.struct(
            state["at"].alias("start"),
            candidate["rank"].alias("rank"),
            hole["start"].alias("end"),
            candidate["kind"].alias("kind"),
            F.substring(candidate["value"], state["at"] - candidate["start"] + 1, size).alias("value"),
        )
        return F.struct(
            F.greatest(state["at"], hole["end"]).alias("at"),
            F.when(size >= WINDOW, F.concat(state["pieces"], F.array(piece))).otherwise(state["pieces"]).alias("pieces"),
        )

    stops = F.concat(F.transform(holes, lambda h: place(h["start"], h["end"])), F.array(place(candidate["end"], candidate["end"])))
    start = F.struct(candidate["start"].alias("at"), none.alias("pieces"))
    return F.aggregate(stops, start, step, lambda state: state["pieces"])


def hot_stretch(value: Column) -> Column:
    """First and last character of the windows of ``value`` whose entropy reaches their limit.

    The limit follows from the characters in the window itself, so that a prefix or
    a separator elsewhere does not raise it.

    One pass over the characters keeps the current window and ``sum``, the total of
    n log2 n over its counts: a character that leaves and one that enters change one
    count each. The entropy is log2(WINDOW) - sum / WINDOW.
    """
    term = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    count = lambda char, text: F.length(text) - F.length(F.replace(text, char, F.lit("")))

    def step(state: Column, char: Column) -> Column:
        i, window = state["i"], state["window"]
        full = F.length(window) == WINDOW
        left = F.when(full, F.substring(window, 2, WINDOW)).otherwise(window)
        gone = F.when(full, count(F.substring(window, 1, 1), window)).otherwise(0)
        had = count(char, left)
        # Last places of a separator, a letter and a hexadecimal letter.
        code = F.ascii(char)
        digit, letter = code.between(48, 57), code.between(65, 90) | code.between(97, 122)
        hexadecimal = code.between(65, 70) | code.between(97, 102)
        return F.struct(
            (i + 1).alias("i"),
            F.concat(left, char).alias("window"),
            (state["sum"] - term(gone) + term(gone - 1) - term(had) + term(had + 1)).alias("sum"),
            F.when(~digit & ~letter, i).otherwise(state["other"]).alias("other"),
            F.when(letter & ~hexadecimal, i).otherwise(state["wide"]).alias("wide"),
            F.when(hexadecimal, i).otherwise(state["hexed"]).alias("hexed"),
            state["first"].alias("first"),
            state["last"].alias("last"),
        )

    def judged(state: Column) -> Column:
        """The state after a step, with its window among the hot ones if it reaches the limit."""
        end = state["i"]
        inside = lambda last: last >= end - WINDOW
        bits = (
            F.when(inside(state["other"]), LIMITS[3]).when(inside(state["wide"]), LIMITS[2])
            .when(inside(state["hexed"]), LIMITS[1]).otherwise(LIMITS[0])
        )
        hot = (end >= WINDOW) & (F.log2(F.lit(float(WINDOW))) - state["sum"] / WINDOW >= bits)
        return F.struct(
            *[state[name].alias(name) for name in ("i", "window", "sum", "other", "wide", "hexed")],
            F.when(hot & (state["first"] < 0), end - WINDOW).otherwise(state["first"]).alias("first"),
            F.when(hot, end).otherwise(state["last"]).alias("last"),
        )

    never = [F.lit(-WINDOW - 1).alias(name) for name in ("other", "wide", "hexed")]
    start = F.struct(
        F.lit(0).alias("i"), F.lit("").alias("window"), F.lit(0.0).alias("sum"), *never, F.lit(-1).alias("first"), F.lit(-1).alias("last")
    )
    # One-element arrays bind the new state, so that it is worked out once.
    bound = lambda state, char: F.transform(F.array(step(state, char)), judged)[0]
    return F.aggregate(F.split(value, ""), start, bound, lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))


def is_allowed(value: Column) -> Column:
    """Whether a string is made of words or of numbers only."""
    return F.regexp(value, F.lit(NUMBERS)) | F.forall(F.split(value, SEPARATORS), lambda part: F.regexp(part, F.lit(WORD_PART)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in each whole text, as arrays of ``start, rank, end, kind, value``.

    Returns ``doc_id, known, spans``, one row for each input row: ``known`` holds
    the matches of the known shapes, ``spans`` these and the stretches that only
    their entropy gives away, by start. Null and empty texts have none. Known
    matches and parts with a placeholder word are cut out of a candidate, and the
    rest is scanned. Allowed strings are not reported.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    shapes = [matches(F.col("text"), pattern, least, kind).alias(kind) for kind, (pattern, least) in KNOWN.items()]
    scanned = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", *shapes, matches(F.col("text"), CANDIDATE, WINDOW, "entropy").alias("candidates")
    )
    overlapping = lambda c: F.filter("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
    shifted = lambda c: lambda m: F.struct((c["start"] + m["start"]).alias("start"), (c["start"] + m["end"]).alias("end"))
    placeholders = lambda c: F.transform(matches(c["value"], PLACEHOLDER, 1, "entropy"), shifted(c))
    narrowed = lambda c: F.struct(c.alias("of"), hot_stretch(c["value"]).alias("hot"))
    placed = lambda x: F.struct(
        (x["of"]["start"] + x["hot"]["first"]).alias("start"),
        x["of"]["rank"].alias("rank"),
        (x["of"]["start"] + x["hot"]["last"]).alias("end"),
        x["of"]["kind"].alias("kind"),
        F.substring(x["of"]["value"], x["hot"]["first"] + 1, x["hot"]["last"] - x["hot"]["first"]).alias("value"),
    )
    return (
        scanned.select("doc_id", "candidates", F.array_sort(F.concat(*KNOWN)).alias("known"))
        .withColumn("pieces", F.flatten(F.transform("candidates", lambda c: rest(c, overlapping(c)))))
        .withColumn("pieces", F.filter("pieces", lambda c: ~is_allowed(c["value"])))
        .withColumn("pieces", F.flatten(F.transform("pieces", lambda c: rest(c, placeholders(c)))))
        .withColumn("pieces", F.filter("pieces", lambda c: ~is_allowed(c["value"])))
        .withColumn("hot", F.filter(F.transform("pieces", narrowed), lambda x: x["hot"]["first"] >= 0))
        .select("doc_id", "known", F.array_sort(F.concat("known", F.transform("hot", placed))).alias("spans"))
    )
