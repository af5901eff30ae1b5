"""Personal data in whole texts: fixed kinds by pattern, further identifiers by bootstrapped context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. They are the
seeds of a bootstrap: the words before and after a seed form a lexical pattern, patterns are scored by
the share of their instances that are known, instances by the patterns that bring them up, and what
confident patterns bring up is known in the next round. Random-looking strings that are assigned to a name,
such as access tokens, are seeds too. All of it is done with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatprep.sources.tables import materialize

KINDS = ("email", "ip", "card", "phone")

# Each pattern finds the leftmost, longest, non-overlapping matches. Possessive quantifiers and the
# conditions on where a match may start (at the start of a run, or where the last match ended) change
# no match; they keep the search linear on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A cheap condition that every text with a match meets.
_HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}

# A possible identifier of another kind: at least six letters, digits and joining signs, with a digit.
_SIGNS = "A-Za-z._@+-"
MENTION = rf"(?<![0-9{_SIGNS}])(?=[{_SIGNS}]*+[0-9])[0-9{_SIGNS}]{{5,}}[A-Za-z0-9]"
CONTEXT_CHARS = 64
# A seed without a fixed kind: letters mixed with digits, assigned to a name.
SECRET = r"^(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}$"
_ASSIGNED = r"[\p{L}\p{N}_]\s*[=:]\s*[\"']?$"

ROUNDS = 3
MIN_INSTANCES = 3
MIN_CONFIDENCE = 0.7
MIN_SCORE = 0.9
_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second digit from the right doubled, digits summed."""
    digits = F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), F.lit(0))

    def worth(digit: Column, place: Column) -> Column:
        d = digit.cast("int")
        return F.when(place % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    summed = F.transform(digits, worth)
    return F.aggregate(summed, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])$"))
    if kind == "card":
        return n.between(14, 19) & _luhn(value)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All matches of a pattern with their places in code points, end exclusive."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, start, step, lambda state: state["found"])


def base_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card and phone numbers, ordered by place, then kind."""
    def of_kind(rank: int, kind: str) -> Column:
        valid = F.filter(spans(text, PATTERNS[kind], kind, rank), lambda s: _valid(kind, s["value"]))
        return F.when(text.rlike(_HINTS[kind]), valid).otherwise(F.array().cast(f"array<{_SPAN}>"))

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)]))


def _pattern(context: Column) -> Column:
    """A word and the signs next to it, in small letters, with any number as 0 and any white space as one space."""
    return F.regexp_replace(F.regexp_replace(F.lower(context), "[0-9]+", "0"), r"\s+", " ")


def _mentions(text: Column, base: Column) -> Column:
    """Possible identifiers with the words and signs around them; ``known`` marks seeds, ``fixed`` those of fixed kinds."""
    def in_context(span: Column, fixed: bool) -> Column:
        before = F.substring(text, F.greatest(span["start"] + 1 - CONTEXT_CHARS, F.lit(1)), F.least(span["start"], F.lit(CONTEXT_CHARS)))
        after = F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS))
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), F.xxhash64(span["value"]).alias("instance"), F.lit(fixed).alias("fixed"),
            (F.lit(fixed) | (span["value"].rlike(SECRET) & before.rlike(_ASSIGNED))).alias("known"),
            F.array(F.concat(_pattern(F.regexp_extract(before, r"\p{L}+[^\p{L}]*$", 0)), F.lit("_")),
                    F.concat(F.lit("_"), _pattern(F.regexp_extract(after, r"^[^\p{L}]*\p{L}+", 0)))).alias("patterns"))

    other = F.filter(spans(text, MENTION, "context", len(KINDS)),
                     lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return F.concat(F.transform(base, lambda s: in_context(s, True)), F.transform(other, lambda s: in_context(s, False)))


def _bootstrap(spark: SparkSession, mentions: DataFrame) -> DataFrame:
    """Known instances and those that confident patterns bring up: ``instance``.

    ``mentions`` holds the edges of the pattern-instance graph (``pattern, instance, known``).
    """
    edges = materialize(spark, mentions.groupBy("pattern", "instance").agg(F.max("known").alias("known")), "contexts")
    seeds = edges.filter("known").select("instance")
    found = seeds.distinct()
    for _ in range(ROUNDS):
        now = edges.join(found.withColumn("new", F.lit(True)), "instance", "left").select(
            "pattern", "instance", F.col("new").isNotNull().alias("known"))
        patterns = now.groupBy("pattern").agg(F.sum(F.col("known").cast("long")).alias("hits"), F.count("*").alias("n")).filter(
            F.col("hits") >= MIN_INSTANCES).select("pattern", ((F.col("hits") - 0.5) / F.col("n")).alias("confidence")).filter(
            F.col("confidence") >= MIN_CONFIDENCE)
        missed = F.exp(F.sum(F.log(1 - F.col("confidence"))))
        found = materialize(spark, edges.filter("NOT known").join(patterns, "pattern").groupBy("instance").agg(
            (1 - missed).alias("score")).filter(F.col("score") >= MIN_SCORE).select("instance").union(seeds).distinct(), "instances")
    return found


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document's personal data: ``doc_id, text_key, spans``.

    ``spans`` is an array of ``start, rank, end, kind`` in order of place, then kind; places are code
    points, ends exclusive. The fixed kinds (``email``, ``ip``, ``card``, ``phone``) are found by
    pattern alone; spans of the kind ``context`` are secrets assigned to a name and identifiers of other
    forms that the bootstrap adds; they never overlap the fixed ones. ``text_key`` identifies the text, so spans can be joined
    back to it. Null and empty texts have no spans; repeated rows and null ids are kept as they are;
    other columns are not read; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("base", F.when(F.col("text").rlike("[0-9@]"), base_spans(F.col("text"))))
    rows = materialize(spark, rows.select("row", "doc_id", text_key(F.col("text")).alias("text_key"), "base", F.when(
        F.col("base").isNotNull(), _mentions(F.col("text"), F.col("base"))).alias("mentions")), "mentions")

    mentions = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    found = _bootstrap(spark, mentions.select(F.explode("patterns").alias("pattern"), "instance", "known"))
    span = F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", F.lit("context").alias("kind"))
    added = mentions.filter("NOT fixed").join(found, "instance", "left_semi").groupBy("row").agg(F.collect_list(span).alias("added"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    base = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return rows.join(added, "row", "left").select(
        "doc_id", "text_key", F.array_sort(F.concat(F.coalesce(base, none), F.coalesce("added", none))).alias("spans"))


def text_key(text: Column) -> Column:
    """Identifies a text by two independent hashes and its length."""
    return F.struct(F.xxhash64(text).alias("hash"), F.crc32(text.cast("binary")).alias("crc"), F.octet_length(text).alias("bytes"))


def mask_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The same rows and columns with each piece of personal data replaced by its kind in brackets.

    Of overlapping spans, the first is replaced and the others with it. Texts without personal data,
    null ones included, stay as they are.
    """
    found = find_personal_data(spark, docs).filter(F.size("spans") > 0).groupBy("text_key").agg(F.first("spans").alias("spans"))
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(F.concat(kept, F.lit("["), span["kind"], F.lit("]"))))
        return F.when(span["start"] < state["at"], F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts"))
                      ).otherwise(F.struct(span["end"].alias("at"), parts.alias("parts")))

    masked = F.aggregate("spans", start, replace, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    keyed = docs.select(F.struct("*").alias("own"), "text", text_key(text.cast("string")).alias("text_key"))
    return keyed.join(found, "text_key", "left").select(
        *[F.coalesce(masked, text).alias(c) if c == "text" else F.col("own")[c].alias(c) for c in docs.columns])
