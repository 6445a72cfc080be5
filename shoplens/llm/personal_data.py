"""Finds personal data in text: mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns give the base spans. Loose patterns propose many more, overlapping ones among them, such as a phone
number without its country code or a spelled-out mail address. Boosted trees, taught by which proposals the strict
patterns and checks confirm, judge a proposal by its format and the words before it, and a threshold set for
precision selects. Everything is a DataFrame expression or a Spark ML model, so it all runs inside Spark.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import small_side, stored

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats keep the search linear and its stack flat. A mail address begins where a run of its characters
# does, or where the last match ended. Only card numbers with 16 to 19 digits can pass, so only they are matched.
_LOCAL = "[A-Za-z0-9._%+-]"
_STRICT = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "(?:[0-9][\\x20-]?){15}[0-9]", "phone": "\\+[0-9]"}

# Loose patterns: numbers in groups, and names beside a domain.
_LOOSE = {
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![A-Za-z0-9])",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}(?:\x20?[(\[]at[)\]]\x20?|\x20at\x20|@)[A-Za-z0-9-]{1,63}(?:(?:\x20?[(\[]dot[)\]]\x20?|\x20dot\x20|\.)[A-Za-z0-9-]{2,63}){1,4}",
}
_LOOSE_HINTS = {"number": "[0-9][\\x20().-]{0,2}[0-9]", "address": "@|\\x20at\\x20[A-Za-z0-9-]+(?:\\.|\\x20?[(\\[]dot[)\\]]|\\x20dot\\x20)|[(\\[]at[)\\]]"}

# Words that announce contact or payment details.
_CUES = r"(?i)\b(call|phone|tel|fax|mobile|contact|mail|write|card|visa|pay|address|reach|anruf|telefon|appel|llam)"

# Proposals that the trees learn from, at most; rows that the trees judge have no limit.
TRAINING_ROWS = 20_000
PRECISION = 0.98

# So many matches of a text are placed together, then moved as one: no list grows match by match in a text that has very many.
RUN = 128

_SPAN = "array<struct<start: int, stop: int, found: string, before: string>>"
FEATURES = ("length", "digits", "groups", "dots", "dashes", "blanks", "plus", "bracket", "at", "luhn", "cue", "address")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id and ``spans`` of every row: start and stop (exclusive) in characters, kind, and whether it is a base span.

    Spans are ordered by kind (email, ip, card, phone), then start. Base spans don't overlap within a kind; a span
    that the trees add overlaps no base span and no better proposal. Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*(_strict(text, kind) for kind in KINDS))
    loose = F.concat(*(_loose(text, form) for form in _LOOSE))
    rows = stored(documents.select("doc_id", F.monotonically_increasing_id().alias("row"), base.alias("base"), loose.alias("loose")), "personal-data")
    added = _selected(stored(_proposals(rows.where(F.size("loose") > 0)), "proposals"))
    return rows.join(small_side(added), "row", "left").select("doc_id", F.array_sort(F.concat("base", F.coalesce("added", F.slice("base", 1, 0))), _order).alias("spans"))


def _proposals(rows: DataFrame) -> DataFrame:
    """row, m (start, stop, form), features, and label: 1 if a base span overlaps the proposal.

    Going through a text's spans by place, the furthest end of the base spans begun so far tells that.
    """
    form = "struct<start: int, stop: int, found: string, before: string, form: string>"
    begun = F.transform("base", lambda s: F.struct(s["start"].alias("at"), s["stop"].alias("reach"), F.lit(None).cast(form).alias("m")))
    ended = F.transform("loose", lambda m: F.struct((m["stop"] - 1).alias("at"), F.lit(None).cast("int").alias("reach"), m.alias("m")))
    placed = rows.select("row", F.inline(F.concat(begun, ended))).withColumn("reach", F.max("reach").over(Window.partitionBy("row").orderBy("at")))
    label = F.coalesce(F.col("reach") > F.col("m.start"), F.lit(False)).cast("double")
    return placed.where("m is not null").select("row", F.struct("m.start", "m.stop", "m.form").alias("m"), _features(F.col("m")).alias("f"), label.alias("label")).select("row", "m", "f.*", "label")


def _order(a: Column, b: Column) -> Column:
    """By kind as listed, then start."""
    place = [F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]) * 2**40 + s["start"] for s in (a, b)]
    return F.when(place[0] < place[1], -1).when(place[0] > place[1], 1).otherwise(0)


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """Every match with its place and the text before it. The parts between matches tell how far each one is in."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), _SPAN).alias("out"))

    def place(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["found"]), F.lit(0))
        item = F.struct(begin.alias("start"), end.alias("stop"), pair["found"].alias("found"), F.right(pair["gap"], F.lit(30)).alias("before"))
        return F.struct(end.alias("at"), F.when(pair["found"].isNull(), state["out"]).otherwise(F.concat(state["out"], F.array(item))).alias("out"))

    def move(state: Column, run: Column) -> Column:
        moved = F.transform(run["out"], lambda m: F.struct((m["start"] + state["at"]).alias("start"), (m["stop"] + state["at"]).alias("stop"), m["found"].alias("found"), m["before"].alias("before")))
        return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["out"], F.array(moved)).alias("out"))

    def runs(pairs: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / RUN).cast("int"))
        return F.transform(numbers, lambda i: F.aggregate(F.slice(pairs, i * RUN + 1, F.lit(RUN)), start, place))

    pairs = F.zip_with(gaps, found, lambda g, f: F.struct(g.alias("gap"), f.alias("found")))
    placed = F.get(F.transform(F.array(pairs), runs), F.lit(0))  # as a variable, the pairs are made once and not for each run
    first = F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), f"array<{_SPAN}>").alias("out"))
    return F.when(text.rlike(hint), F.flatten(F.aggregate(placed, first, move)["out"])).otherwise(F.from_json(F.lit("[]"), _SPAN))


def _strict(text: Column, kind: str) -> Column:
    """The base spans of one kind: matches that pass the kind's check."""
    digits = {
        "email": lambda m: F.lit(True),
        "ip": lambda m: F.forall(F.split(m, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) < 4) & F.forall(F.split(m, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.right(part, F.lit(9)).cast("int")) <= 255),
        "card": _luhn,
        "phone": lambda m: F.length(_digits(m)).between(8, 15),
    }[kind]
    kept = F.filter(_matches(text, _STRICT[kind], _HINTS[kind]), lambda m: digits(m["found"]))
    return F.transform(kept, lambda m: F.struct(m["start"].alias("start"), m["stop"].alias("stop"), F.lit(kind).alias("kind"), F.lit(True).alias("base")))


def _loose(text: Column, form: str) -> Column:
    """The proposals of one loose pattern."""
    return F.transform(_matches(text, _LOOSE[form], _LOOSE_HINTS[form]), lambda m: F.struct(m["start"].alias("start"), m["stop"].alias("stop"), m["found"].alias("found"), m["before"].alias("before"), F.lit(form).alias("form")))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """From the right, every second digit counts double, its own digits summed; the total must end in 0."""
    digits = F.filter(F.split(F.reverse(_digits(text)), ""), lambda d: d != "")
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _features(m: Column) -> Column:
    """Format and context of a proposal as numbers."""
    found = m["found"]
    count = lambda pattern: F.regexp_count(found, F.lit(pattern)).cast("double")
    flag = lambda condition: condition.cast("double")
    columns = (
        F.length(found).cast("double"), count("[0-9]"), count("[0-9]+"), count("\\."), count("-"), count(" "), flag(found.startswith("+")), flag(found.contains("(")),
        flag(found.contains("@")), flag(_luhn(found)), flag(m["before"].rlike(_CUES)), flag(m["form"] == "address"),
    )
    return F.struct(*(c.alias(name) for c, name in zip(columns, FEATURES, strict=True)))


def _selected(proposals: DataFrame) -> DataFrame:
    """(row, added): the proposals that the trees take and no base span covers."""
    unsure = proposals.where("label = 0")
    fold, place = F.pmod(F.xxhash64("row"), F.lit(4)), F.xxhash64("row", "m.start")
    sample = stored(proposals.where(fold != 0).orderBy(place, "m.start").limit(TRAINING_ROWS).select(place.alias("place"), *FEATURES, "label"), "training-proposals")
    nothing = unsure.limit(0).groupBy("row").agg(F.collect_list(F.struct("m.start", "m.stop", F.lit("").alias("kind"), F.lit(False).alias("base"))).alias("added"))
    if sample.select("label").distinct().count() < 2:
        return nothing
    # A sign that only strict patterns ask for would tell the answer, so the trees don't see it.
    vector = VectorAssembler(inputCols=[f for f in FEATURES if f not in ("plus", "at")], outputCol="vector")
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=8, maxDepth=4, seed=1)
    model = trees.fit(vector.transform(sample).select("vector", "label").coalesce(1))
    chance = vector_to_array("probability")[1]
    # The lowest threshold from which on enough of the proposals that the trees did not learn from are confirmed ones.
    unseen = proposals.where((fold == 0) | (place > sample.agg(F.max("place")).first()[0]))
    bins = model.transform(vector.transform(unseen)).groupBy(F.floor(chance * 100).alias("bin")).agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy(F.desc("bin")).collect()
    threshold, n, good = 2.0, 0, 0.0
    for row in bins:
        n, good = n + row["n"], good + row["good"]
        if good >= PRECISION * n:
            threshold = row["bin"] / 100
    taken = model.transform(vector.transform(unsure)).select("row", "m", "digits", chance.alias("chance")).where(F.col("chance") >= threshold)
    kind = F.when(F.col("m.form") == "address", "email").when(F.col("digits") >= 16, "card").otherwise("phone")
    ranked = taken.withColumn("ends", F.max("m.stop").over(Window.partitionBy("row").orderBy("m.start", F.desc("chance")).rowsBetween(Window.unboundedPreceding, -1)))
    return ranked.where("ends is null or m.start >= ends").groupBy("row").agg(F.collect_list(F.struct("m.start", "m.stop", kind.alias("kind"), F.lit(False).alias("base"))).alias("added"))
