"""Personal data in documents: known forms, and identifiers found by their context.

Four patterns find e-mail and network addresses, card and phone numbers. They seed a
search for identifiers of unknown form: words that mostly stand before known personal
data ("passport:") are cues, numbers after a good cue are personal data too, and
those numbers in turn show further cues. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import table_path
from .folds import before, bind, blocks

SPACE = r"\x20\x09-\x0D"

#: The forms searched for. Repeats give nothing back and a match can't start inside
#: a run of its own characters, which keeps the search linear on any text:
#: wherever a run's start fails, so do the places after it.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a form to be searched for.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
#: Letters and digits with three digits in a row: what an identifier may look like.
IDENTIFIER = r"(?<![A-Za-z0-9/_-])[A-Za-z0-9][A-Za-z0-9/_-]*[0-9]{3}[A-Za-z0-9/_-]*+"

#: A cue stands before personal data at least this often, of all the times it occurs,
#: and before this many different values.
CONFIDENCE, SUPPORT = 0.5, 5

#: Beyond the end of any text.
FAR = 2**31 - 1

SPAN = "struct<kind:string,start:int,end:int,value:string,cue:string>"


def occurrences(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern as an array of SPAN; positions count code points, ends
    are exclusive. The cue is the word before a match, in lower case."""
    # The pieces between the matches and the matches themselves add up to the text.
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def span(pair: Column, at: Column) -> Column:
        start = at + F.length(pair["gap"])
        cue = F.lower(F.regexp_extract(F.right(pair["gap"], F.lit(64)), rf"([^{SPACE}]+)[{SPACE}]*$", 1))
        end = start + F.length(pair["value"])
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"), cue.alias("cue"))

    def spans(matched: Column) -> Column:
        lengths = F.transform(matched, lambda p: F.length(p["gap"]) + F.length(p["value"]))
        return F.zip_with(matched, before(lengths, lambda x, y: x + y, 0), span)

    none = F.from_json(F.lit("[]"), f"array<{SPAN}>")
    found = bind(F.filter(pairs, lambda p: p["value"].isNotNull()), spans)
    needed = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED else text.rlike("[0-9]{3}" if kind == "id" else "[0-9]")
    return F.when(needed, found).otherwise(none)


def known_forms(text: Column) -> Column:
    """Spans of the four known forms that pass their checks, by kind, then start."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": lambda s: F.length(digits(s)).between(13, 19) & F.call_function("luhn_check", digits(s)),
        "phone": lambda s: F.length(digits(s)).between(9, 15),
    }
    return F.concat(*[F.filter(occurrences(text, kind, form), checks[kind]) for kind, form in FORMS.items()])


def apart(others: Column, known: Column) -> Column:
    """The spans of ``others`` that overlap none of ``known``, by start."""
    place = lambda is_known: lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(is_known).alias("known"), s.alias("span"))

    def free(spans: Column) -> Column:
        # Known spans that start earlier must have ended, and the next must start later.
        ended = before(F.transform(spans, lambda s: F.when(s["known"], s["end"]).otherwise(0)), F.greatest, 0)
        starts = F.transform(F.reverse(spans), lambda s: F.when(s["known"], s["start"]).otherwise(FAR))
        near = F.arrays_zip(spans.alias("s"), ended.alias("ended"), F.reverse(before(starts, F.least, FAR)).alias("next"))
        kept = F.filter(near, lambda n: ~n["s"]["known"] & (n["ended"] <= n["s"]["start"]) & (n["next"] >= n["s"]["end"]))
        return F.transform(kept, lambda n: n["s"]["span"])

    return bind(F.sort_array(F.concat(F.transform(known, place(True)), F.transform(others, place(False)))), free)


def spot(documents: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, a ``key`` for its id and text, the spans of ``known``
    forms, and ``others`` that look like identifiers and overlap none of these."""
    text = F.coalesce("text", F.lit(""))
    return cut_lineage(
        documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), known_forms(text).alias("known"), occurrences(text, "id", IDENTIFIER).alias("others"))
        .withColumn("others", apart(F.col("others"), F.col("known")))
    )


def discover(documents: DataFrame, spotted: DataFrame) -> DataFrame:
    """Identifiers of unknown form: ``key`` and the array ``found`` of their spans.

    Each round scores every cue by the share of its occurrences that stand before a value
    held to be personal, then accepts the values after good cues, until none is new.
    """
    words = documents.select(F.explode(F.split(F.lower("text"), f"[{SPACE}]+")).alias("cue"))
    seen = (
        spotted.select("key", F.explode(F.concat("known", "others")).alias("span"))
        .select("key", "span", "span.cue", "span.value", (F.col("span.kind") != "id").alias("personal"))
    )
    edges = cut_lineage(seen.groupBy("cue", "value").agg(F.count("*").alias("n"), F.max("personal").alias("personal")))
    used = cut_lineage(
        words.filter("cue <> ''").groupBy("cue").agg(F.count("*").alias("used")).join(edges.select("cue").distinct(), "cue", "left_semi")
    )
    while True:
        good = (
            edges.filter("personal")
            .groupBy("cue")
            .agg(F.sum("n").alias("before"), F.count("*").alias("values"))
            .join(used, "cue")
            .filter((F.col("values") >= SUPPORT) & (F.col("before") >= CONFIDENCE * F.col("used")))
            .select("cue")
        )
        accepted = edges.join(good, "cue", "left_semi").select("value").distinct().withColumn("accepted", F.lit(True))
        edges = cut_lineage(
            edges.join(accepted, "value", "left")
            .select("cue", "value", "n", F.coalesce("accepted", "personal").alias("personal"), (~F.col("personal") & F.col("accepted")).alias("new"))
        )
        if edges.filter("new").isEmpty():
            break
    values = edges.filter("personal").select("value").distinct()
    return (
        seen.filter("NOT personal").join(values, "value", "left_semi").groupBy("key").agg(F.sort_array(F.collect_set("span")).alias("found"))
    )


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``key``, ``known`` and ``found`` spans of every row of ``documents``.

    Reads ``doc_id`` and ``text``; a null or empty text has none. Repeated rows
    have the same spans each.
    """
    spotted = spot(documents)
    none = F.filter("known", lambda s: F.lit(False))
    found = spotted.drop("others").join(discover(documents, spotted), "key", "left")
    return found.withColumn("found", F.coalesce("found", none))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each piece of personal data replaced by its kind in brackets;
    overlapping ones become one. All rows and columns stay."""
    spans = (
        personal_data(documents)
        .select("key", F.array_sort(F.transform(F.concat("known", "found"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("spans"))
        .filter(F.size("spans") > 0)
        .dropDuplicates(["key"])
    )

    text = F.col("row.text")

    def cut(places: Column) -> Column:
        """The text before each of these places, followed by the kind found there."""
        first = places[0]["at"]
        part = F.substring(text, first + 1, F.element_at(places, -1)["start"] - first)
        piece = lambda part: lambda p: F.concat(F.substring(part, p["at"] - first + 1, p["start"] - p["at"]), F.lit("["), F.upper(p["kind"]), F.lit("]"))
        return bind(part, lambda part: F.array_join(F.transform(places, piece(part)), ""))

    # A span that starts before an earlier one ends belongs to that one.
    ended = before(F.transform("spans", lambda s: s["end"]), F.greatest, 0)
    places = F.zip_with("spans", ended, lambda s, at: F.struct(at.alias("at"), s["start"].alias("start"), s["kind"].alias("kind")))
    parts = bind(F.filter(places, lambda p: p["start"] >= p["at"]), lambda places: F.transform(blocks(places), cut))
    rest = F.substring(text, F.array_max(F.transform("spans", lambda s: s["end"])) + 1, F.length(text))
    clean = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join(parts, ""), rest))
    rows = documents.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*documents.columns).alias("row"))
    return rows.join(spans, "key", "left").select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the known forms in every document, a digest of their places, and
    the places of all personal data found."""
    found = personal_data(spark.read.parquet(table_path(tables_dir, "documents")))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, FORMS), F.sha2(places("known"), 256).alias("base_sha256"), places(F.concat("known", "found")).alias("spans")
    )
