"""Personal data in texts: strict patterns, and a boosted model for what they miss.

Strict patterns with checks find the certain spans. Looser generators propose
many more, which may overlap. Some of these would pass the checks if they were
written in full: an address with (at) and (dot), a phone number without its
plus sign. Boosted trees learn which of them are meant so, from the strict
matches, the same matches rewritten in such loose forms, and other runs of
digits. A threshold calibrated on all that they did not learn from selects the
spans to add.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.rows import let
from reelwright.session import materialize

KINDS = ["email", "ip", "card", "phone"]
# Matches are those of the plain patterns; possessive repeats and the tests
# before the first character only keep long runs of such characters from
# being tried again from each of their characters.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9-]++"
             r"(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9](?:[\x20.-]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){8,14}(?![0-9])",
}
# What a text must contain to be searched for a kind at all.
NEEDED = {"email": r"@|[(\[]at[)\]]", "ip": "[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": "[0-9]"}
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FEATURES = ["kind_no", "length", "digits", "groups", "letters", "marks", "word_before", "sign_before", "word_after"]
# Bound of the examples learnt from, and how many of the selected ones must be rewritten matches, not other digits.
SAMPLE_ROWS, PRECISION = 20_000, 0.98


def passes(kind: Column, match: Column) -> Column:
    """Whether a span meets the strict form and checks of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    count = F.length(digits)
    return (F.when(kind == "email", match.rlike(r"^[^@\s(\[]+@[^@\s(\[]+$"))
            .when(kind == "ip", match.rlike(rf"^{PART}(?:\.{PART}){{3}}$"))
            .when(kind == "card", match.rlike(r"^[0-9\x20-]+$") & count.between(14, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", match.startswith("+") & count.between(10, 15)).otherwise(False))


def in_full(kind: Column, match: Column) -> Column:
    """A loosely written span as the strict form has it."""
    address = F.regexp_replace(F.regexp_replace(match, r" ?[(\[]at[)\]] ?", "@"), r" ?[(\[]dot[)\]] ?", ".")
    return (F.when(kind == "email", address).when(kind == "ip", F.regexp_replace(match, r"[\[\]]", ""))
            .when(kind == "card", F.translate(match, ".", "-")).otherwise(F.concat(F.lit("+"), F.ltrim(match, F.lit("+")))))


def loosened(kind: Column, match: Column) -> Column:
    """A strict match as people write it loosely."""
    domain = F.replace(F.substring_index(match, "@", -1), F.lit("."), F.lit(" (dot) "))
    return (F.when(kind == "email", F.concat(F.substring_index(match, "@", 1), F.lit(" (at) "), domain))
            .when(kind == "ip", F.replace(match, F.lit("."), F.lit("[.]")))
            .when(kind == "card", F.translate(match, " -", "..")).otherwise(F.ltrim(match, F.lit("+"))))


def spans(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """All matches in the column ``text``: ``key``, ``kind``, ``match``, ``start`` and ``end`` in characters, and the
    text just before and after.

    Each pattern cuts the text into what lies between its matches, and the
    lengths of all that comes before a match add up to its start.
    """

    def of(kind: str) -> Column:
        found = F.when(F.col("text").rlike(NEEDED[kind]), F.regexp_extract_all("text", F.lit(patterns[kind]), 0))
        between = F.transform(F.split("text", patterns[kind], -1), lambda p: F.struct(
            F.length(p).alias("gap"), F.right(p, F.lit(12)).alias("before"), F.left(p, F.lit(2)).alias("after")))
        return let(found, lambda m: F.when(F.size(m) > 0, F.zip_with(between, m, lambda b, match: F.struct(
            F.lit(kind).alias("kind"), b.alias("b"), match.alias("match")))))

    every = F.flatten(F.array_compact(F.array(*map(of, patterns))))
    parts = rows.select("key", F.posexplode(every).alias("i", "s")).select("key", "i", "s.kind", "s.b.*", "s.match")
    order = Window.partitionBy("key", "kind").orderBy("i")
    length = F.coalesce(F.length("match"), F.lit(0))
    passed = F.sum(F.col("gap") + length).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (parts.withColumn("end", passed).withColumn("after", F.lead("after").over(order)).where("match is not null")
            .select("key", "kind", "match", (F.col("end") - F.length("match")).alias("start"), "end", "before", "after"))


def described(proposals: DataFrame) -> DataFrame:
    """The proposals with ``FEATURES``, none of which repeats a strict check, and whether they are strict matches.

    ``loose`` ones would be if written in full, and are no part of a longer word.
    """

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace("match", pattern, "")).cast("double")

    values = [F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")), F.length("match"), left("[^0-9]"),
              F.size(F.split("match", "[^A-Za-z0-9]+")), left("[^A-Za-z]"), left("[A-Za-z0-9+ ]"),
              F.col("before").rlike(r"\p{L}\s?$"), F.col("before").rlike(r"[:=#$]\s?$"), F.col("after").rlike(r"^\s?\p{L}")]
    strict = passes(F.col("kind"), F.col("match"))
    alone = ~F.col("before").rlike("[A-Za-z0-9_]$") & ~F.coalesce(F.col("after"), F.lit("")).rlike("^[A-Za-z0-9_]")
    loose = ~strict & alone & passes(F.col("kind"), in_full(F.col("kind"), F.col("match")))
    return proposals.select("*", *(F.coalesce(v.cast("double"), F.lit(0.0)).alias(n) for v, n in zip(values, FEATURES)),
                            strict.alias("strict"), loose.alias("loose"))


def examples(proposals: DataFrame) -> DataFrame:
    """What is known about proposals: ``label`` 1 for strict matches and their ``loosened`` forms, 0 for other digits.

    Loose forms in the texts themselves are left out, as they are what the
    model is asked about. Phone numbers without a plus sign count as such if
    some strict match has the same form but for its digits.
    """
    strict = proposals.where("strict")
    forms = described(strict.select("key", "kind", "start", "before", "after", loosened(F.col("kind"), F.col("match")).alias("match"))) \
        .where("not strict")
    shape = F.when(F.col("kind") == "phone", F.translate("match", "123456789", "000000000")).otherwise("").alias("shape")
    # Stored, so that Spark sends the few forms to all tasks.
    known = materialize(forms.select("kind", shape).distinct())
    others = proposals.where("not strict and kind <> 'email'").withColumn("shape", F.when(F.col("loose"), shape)) \
        .join(known, ["kind", "shape"], "left_anti")
    columns = ["key", "kind", "start", *FEATURES]
    return (strict.select(*columns, F.lit(1).alias("label"), F.lit(False).alias("added"))
            .unionByName(forms.select(*columns, F.lit(1).alias("label"), F.lit(True).alias("added")))
            .unionByName(others.select(*columns, F.lit(0).alias("label"), F.lit(True).alias("added"))))


def likely(proposals: DataFrame) -> DataFrame | None:
    """Loosely written proposals that are likely meant as personal data, with their chance; None if nothing can be learnt."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = materialize(examples(proposals).withColumn("lot", F.xxhash64("key", "kind", "start")))
    sample = materialize(known.where("lot % 4 <> 0").orderBy("lot").limit(SAMPLE_ROWS))
    labels, last = sample.agg(F.count_distinct("label"), F.max("lot")).first()
    if labels < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(assembler.transform(sample))
    # Rounded, so that few different chances are counted.
    chance = F.round(vector_to_array("probability")[1], 4).alias("chance")
    held_out = known.where("added").where((F.col("lot") % 4 == 0) | (F.col("lot") > last))
    # From the likeliest down, the last chance at which enough of the examples so far are loose forms.
    seen = model.transform(assembler.transform(held_out)).select("label", chance).groupBy("chance").agg(
        F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("chance")).collect()
    threshold, good, n = None, 0, 0
    for r in seen:
        good, n = good + r["good"], n + r["n"]
        # Two more failures than were seen must be bearable, so a few examples prove nothing.
        if good >= PRECISION * (n + 2):
            threshold = r["chance"]
    if threshold is None:
        return None
    return model.transform(assembler.transform(proposals.where("loose"))).select("key", "kind", "start", "end", chance) \
        .where(F.col("chance") >= threshold)


def personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Spans of e-mail and IP addresses, payment cards and phone numbers in every whole text.

    ``key`` names a column that is unique in ``docs``. Returns ``key``,
    ``kind``, ``start`` and ``end`` (in characters, the end exclusive) and
    ``strict``: true for matches of the strict patterns that pass their checks,
    which never overlap others of their kind; false for spans that the model
    adds, which overlap no other span. Null and empty texts have none.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text")).where("text is not null")
    found = materialize(spans(rows, STRICT).where(passes(F.col("kind"), F.col("match")))
                        .select("key", "kind", "start", "end", F.lit(True).alias("strict")))
    more = likely(materialize(described(spans(rows, LOOSE))))
    if more is None:
        return found
    both = found.withColumn("chance", F.lit(2.0)).unionByName(more.withColumn("strict", F.lit(False)))
    # Of spans that overlap in a chain, the strict ones stay, or else the likeliest.
    order = Window.partitionBy("key").orderBy("start", "end", "kind")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    chains = both.withColumn("new", F.coalesce(F.col("start") >= reach, F.lit(True)).cast("int")) \
        .withColumn("chain", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    best = Window.partitionBy("key", "chain").orderBy(F.desc("chance"), "start", "kind")
    return chains.withColumn("place", F.row_number().over(best)).where("strict or place = 1") \
        .select("key", "kind", "start", "end", "strict")
