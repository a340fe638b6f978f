r"""Personal data: patterns for direct identifiers, and terms that give them away.

Emails, IP addresses, card numbers and phone numbers are found by pattern. A name or a place in the same
document can reveal the same person though it fits no pattern. How much it does is measured on the corpus:
a term discloses

    1 + log(both / term) / log(N / entity)

of an entity's information, where N, `term`, `entity` and `both` count documents. A term found only with
one entity discloses all of it (1), one that is common everywhere nothing. Small counts are corrected
twice: the first document that a term shares with an entity is no evidence, and a term must share more
documents with it than any word of the corpus would by chance. Terms that exceed a threshold are removed
wherever they stand; patterns are generalised to the name of their kind.

All of it is built-in functions. Positions count characters (code points), and ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.scratch import broadcast_if_small, use_checkpoints

# A match starts where the one before ended or at the first character of its run; without this, a long run
# that does not match would be tried again from each of its characters.
_FRESH = r"(?:\G|(?<![{0}]))"
PATTERNS = {
    "email": _FRESH.format(r"A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _FRESH.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Whole chains of digits, single spaces and hyphens between them, with 14 to 19 digits.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
WORD = r"\p{L}[\p{L}\p{M}'-]*+"
BROADCAST_TERMS = 200_000


def located(text: Column, pattern: str) -> Column:
    """All matches of `pattern` with their places, as structs (start, end, value)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    none = F.lit([]).cast("array<struct<start:int,end:int,value:string>>")

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(F.slice(pieces, 1, F.size(found)), begin, add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(none)


def passes_luhn(digits: Column) -> Column:
    def weighed(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (place % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), weighed)
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def entities(text: Column) -> Column:
    """Pattern matches of all kinds in order, as structs (start, kind_no, end, kind, value)."""
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        valid = F.filter(located(text, pattern), lambda s: is_valid(kind, s["value"]))
        found.append(F.transform(valid, lambda s: _span(s, number, kind)))
    return F.array_sort(F.concat(*found))


def _span(s: Column, number: int, kind: str) -> Column:
    named = F.lit(number).alias("kind_no"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")
    return F.struct(s["start"].alias("start"), *named)


def words_beside(text: Column) -> Column:
    """The words of a text in order, lower-cased, without those inside emails (no other pattern has letters)."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(text, PATTERNS["email"], " ")), F.lit(WORD), F.lit(0))


def places_of(text: Column, terms: Column) -> Column:
    """Where the words in `terms` (lower-cased) stand, as spans of kind `term`."""
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    pieces = F.slice(F.arrays_zip(F.split(text, WORD, -1).alias("gap"), found.alias("value")), 1, F.size(found))
    none = F.lit([]).cast("array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>")

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end, value = start + F.length(piece["value"]), F.lower(piece["value"])
        place = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
        spans = F.when(F.array_contains(terms, value), F.concat(done["spans"], F.array(_span(place, KINDS.index("term"), "term"))))
        return F.struct(end.alias("at"), spans.otherwise(done["spans"]).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def find_personal_data(docs: DataFrame, *, disclosure: float = 0.9, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of `docs`: the key, `text`, and `spans` (start, kind_no, end, kind, value) in order.

    A word is a span of kind `term`, in every document, if it discloses at least `disclosure` of some entity.
    Copies of a document count once as evidence, and most near copies do.

    Null and empty texts have no spans. Rows that repeat a key are searched one by one, but share their
    terms. An empty table gives an empty result. Columns other than the key and the text are ignored.
    """
    use_checkpoints(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(column, F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    found = texts.withColumn("base", entities(F.col("text")))

    # Copies agree in the least hash of their word pairs, near copies mostly; other texts hardly ever.
    words = words_beside(F.col("text"))
    pair_hashes = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    holders = found.where(F.size("base") > 0).select(
        "key", "version", F.array_min(pair_hashes).alias("origin"), F.array_distinct(words).alias("words"),
        F.array_distinct(F.transform("base", lambda s: s["value"])).alias("held"),
    ).checkpoint()
    # An entity of one origin has no term with evidence, so only the others meet the words of their documents.
    held = holders.select("origin", F.explode("held").alias("entity")).groupBy("entity").agg(F.count_distinct("origin").alias("with_entity"))
    held = broadcast_if_small(held.where("with_entity > 1").checkpoint(), BROADCAST_TERMS)
    shared = holders.select("origin", "words", F.explode("held").alias("entity")).join(held.select("entity"), "entity")
    pairs = shared.select("entity", "origin", F.explode("words").alias("value")).groupBy("entity", "value", "origin").agg(F.count("*").alias("n"))
    pairs = pairs.groupBy("entity", "value").agg(F.count("*").alias("both"), F.sum("n").alias("rows")).where("both > 1").checkpoint()

    in_texts = texts.select("key", "version", F.explode(F.array_distinct(words)).alias("value"))
    known = in_texts.groupBy("value").agg(F.count("*").alias("with_term")).where("with_term > 1").checkpoint()
    total, tested = F.lit(float(texts.count())), F.lit(float(max(1, known.count())))
    # Documents of one origin count once among those with the term, too.
    apart = F.col("with_term") - F.col("rows") + F.col("both")
    rarity = F.log(total / F.col("with_entity"))
    tells = F.log((F.col("both") - 1) / (apart - 1)) >= (disclosure - 1) * rarity
    beyond_chance = F.col("both") * rarity > F.log(tested)
    telling = pairs.join(held, "entity").join(known, "value").where(tells & beyond_chance).select("value").distinct().checkpoint()

    added = in_texts.join(broadcast_if_small(telling, BROADCAST_TERMS), "value")
    added = added.groupBy(F.col("key").alias("_key"), F.col("version").alias("_version")).agg(F.collect_set("value").alias("terms")).checkpoint()
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_version"))
    joined = found.join(broadcast_if_small(added, BROADCAST_TERMS), same, "left")
    # A word inside another entity is covered already.
    extra = F.filter(places_of(F.col("text"), F.col("terms")), lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", extra)))
    return joined.select(F.col("key").alias(key), "text", spans.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with entities generalised to `[kind]` and revealing terms removed; overlapping spans are one."""

    def add(done: Column, s: Column) -> Column:
        name = F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        out = F.when(s["start"] >= done["at"], F.concat(done["out"], between, name)).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.length(text)
    return F.aggregate(spans, begin, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, rest)))
