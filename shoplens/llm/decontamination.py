"""Finds benchmark questions in documents, re-parameterised ones included.

Numbers and units become typed placeholders on both sides, and windows of these templates are hashed and joined. Each hit says where in a
document a question would begin. There the whole question is laid over the text: its literal words must be there,
and what stands in place of its numbers, units and names must correspond one to one, as it does when someone
has put new values into a question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import BLANKS, small_side, stored

# Words in a window, how many of them must be no placeholders, and how many words a document's next window is further on.
# Any five words of a question in a row hold a window of the document. Questions shorter than a window are too common as phrases to tell.
WINDOW, LITERALS, STEP = 4, 2, 2

# Questions with fewer words must be there in full, others by this share of their words.
SHORT, COVERED = 11, 0.5

_UNITS = (
    "mm|cm|m|km|g|kg|mg|l|ml|s|ms|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|foot|inch|inches|"
    "meters?|metres?|kilometers?|kilometres?|grams?|kilograms?|pounds?|liters?|litres?|percent|dollars?|euros?|cents?|usd|eur|kmh|mph"
)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, items): each row of ``documents`` that holds questions of ``benchmark``, with their ids in order.

    A question of 11 words or more counts as found where at least half of its words stand in their places, a shorter one where all do;
    one of fewer than 5 words never does. Its numbers, units and names may be others, if each is replaced by the same value
    throughout. Every occurrence is judged on its own. Case and punctuation don't matter. Texts are searched whole,
    however long; null and empty ones hold nothing. Rows of ``documents`` that repeat are each judged alike and listed once.
    """
    hits = _found(documents, benchmark)
    return hits.groupBy("row_key").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_set("item_id")).alias("items")).select("doc_id", "items")


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that hold a question of ``benchmark``; columns stay as they are."""
    found = small_side(stored(_found(documents, benchmark).select("row_key").distinct(), "contaminated"))
    held = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), _row_key().alias("row_key"))
    return held.join(found, "row_key", "left_anti").select(*(F.col(f"row.`{c}`") for c in documents.columns))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _found(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, row_key, item_id) of the questions found."""
    items = benchmark.where("item_id is not null").select("item_id", _words(F.col("text")).alias("own"), typed("text").alias("typed"), template("text").alias("template"))
    items = stored(items.where(F.size("own") >= WINDOW + STEP - 1), "benchmark-words")
    told = F.exists(F.sequence(F.lit(0), F.size("own") - WINDOW), lambda i: _literals("typed", i) >= LITERALS)
    found = _occurrences(documents, items.where(told), "typed")
    # A question such as a number series has no window to tell it by but its own values.
    series = items.where(~told)
    return found if series.isEmpty() else found.union(_occurrences(documents, series, "own"))


def _occurrences(documents: DataFrame, items: DataFrame, words: str) -> DataFrame:
    """The questions of ``items`` that a window of ``words``, with typed placeholders or their own values, leads to."""
    places = F.filter(F.sequence(F.lit(0), F.size("own") - WINDOW), lambda i: (_literals("typed", i) >= LITERALS) | F.lit(words == "own"))
    anchors = items.select("item_id", F.explode(F.transform(places, lambda i: F.struct(i.alias("at"), _window(words, i).alias("hash")))).alias("w"))
    anchors = stored(anchors.select("item_id", "w.hash", F.col("w.at").alias("item_at")), "benchmark-windows")

    texts = documents.select("doc_id", "text", _row_key().alias("row_key"))
    hashed = texts.select("row_key", (typed("text") if words == "typed" else _words(F.col("text"))).alias(words))
    # A filter on the number of words would be moved below the split and make it run twice.
    steps = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW, F.lit(STEP)))
    hashed = hashed.select("row_key", F.posexplode(F.transform(steps, lambda i: _window(words, i))).alias("step", "hash"))
    starts = hashed.join(small_side(anchors), "hash").select("row_key", "item_id", (F.col("step") * STEP - F.col("item_at")).alias("start")).distinct()
    starts = stored(starts.groupBy("row_key").agg(F.collect_list(F.struct("item_id", "start")).alias("starts")), "window-hits")

    # Only documents with a hit are read again.
    held = texts.join(small_side(starts), "row_key").select("doc_id", "row_key", "starts", _words(F.col("text")).alias("words"))
    laid = held.select("doc_id", "row_key", "words", F.explode("starts").alias("hit")).select("doc_id", "row_key", "words", "hit.*").join(small_side(items), "item_id")
    pairs = F.transform("own", lambda word, i: F.struct(word.alias("item"), F.get("words", F.col("start") + i).alias("own"), F.get("template", i).alias("kind")))
    laid = laid.select("doc_id", "row_key", "item_id", pairs.alias("pairs"))
    return laid.where(_copied("pairs") | _reworked("pairs")).select("doc_id", "row_key", "item_id").distinct()


def _window(words: str, start: Column) -> Column:
    return F.xxhash64(*(F.get(words, start + k) for k in range(WINDOW)))


def _literals(words: str, start: Column) -> Column:
    return sum((F.when(F.get(words, start + k).startswith("<"), 0).otherwise(1) for k in range(WINDOW)), F.lit(0))


def _enough(count: Column, words: Column, pairs: str) -> Column:
    return count >= F.when(F.size(pairs) < SHORT, words).otherwise(F.ceil(words * COVERED))


def _copied(pairs: str) -> Column:
    """So many of the question's words follow each other in their places, its values included."""
    runs = F.aggregate(
        pairs, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")),
        lambda run, p: F.struct(F.when(p["item"] == p["own"], run["now"] + 1).otherwise(0).alias("now"), F.greatest(run["most"], F.when(p["item"] == p["own"], run["now"] + 1).otherwise(0)).alias("most")),
    )
    return _enough(runs["most"], F.size(pairs), pairs)


def _reworked(pairs: str) -> Column:
    """The literal words stand in their places, and the values between them correspond."""
    literal = F.filter(pairs, lambda p: ~p["kind"].startswith("<"))
    slots = F.filter(pairs, lambda p: p["kind"].startswith("<"))
    values = F.array_distinct(F.transform(slots, lambda p: F.struct(p["item"], p["own"])))
    one_to_one = (F.size(F.array_distinct(values["item"])) == F.size(values)) & (F.size(F.array_distinct(values["own"])) == F.size(values))
    numbers = F.forall(slots, lambda p: F.coalesce((p["kind"] == "<number>") == p["own"].rlike("[0-9]"), F.lit(False)))
    equal = F.size(F.filter(literal, lambda p: p["item"] == p["own"]))
    return (F.size(literal) >= WINDOW) & _enough(equal, F.size(literal), pairs) & one_to_one & numbers


def typed(column: str) -> Column:
    """The words of a text in lower case without punctuation, with <number> and <unit> for values."""
    text = F.coalesce(column, F.lit(""))
    return _split(F.when(text.rlike("[0-9]"), _measured(text)).otherwise(text))


def template(column: str) -> Column:
    """The words of a text in lower case without punctuation, with <number>, <unit> and <name> for values.

    A name is a capitalised word inside a sentence. Each word gives one template word, as ``_words`` has them.
    """
    text = F.coalesce(column, F.lit(""))
    named = F.regexp_replace(text, rf"(?<=[^.!?:{BLANKS}]\x20)\p{{Lu}}[^{BLANKS}]*+", "<name>")
    return _split(F.when(text.rlike("[0-9]"), _measured(named)).otherwise(named))


def _measured(text: Column) -> Column:
    numbered = F.regexp_replace(text, rf"(?<![^{BLANKS}])[^0-9{BLANKS}]*+[0-9][^{BLANKS}]*+", "<number>")
    return F.regexp_replace(numbered, rf"(?i)(?<=<number>\x20)(?:{_UNITS})(?![^{BLANKS}.,;:!?)])", "<unit>")


def _words(text: Column) -> Column:
    return _split(F.coalesce(text, F.lit("")))


def _split(text: Column) -> Column:
    """Words in lower case, bare of punctuation; what has no letter or digit is no word."""
    bare = F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}\p{{M}}<>{BLANKS}]++", "")
    return F.split(F.regexp_replace(bare, rf"^[{BLANKS}]++|[{BLANKS}]++$", ""), rf"[{BLANKS}]++")
