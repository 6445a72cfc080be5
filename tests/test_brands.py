import collections
import os
import unicodedata

from shoplens.jobs import trends
from shoplens.operators.brands import standard_brands

WIDE_BLANK, ACCENT = chr(0x3000), chr(0x301)


def bare(text):
    """Without white space at the ends. Python also counts four separators as white space, which Unicode doesn't."""
    ends = [i for i, c in enumerate(text) if not c.isspace() or 0x1C <= ord(c) <= 0x1F]
    return text[ends[0] : ends[-1] + 1] if ends else ""


def expected(texts):
    """The mapping worked out text by text."""
    groups = collections.defaultdict(collections.Counter)
    same = lambda t: unicodedata.normalize("NFD", unicodedata.normalize("NFD", bare(t)).casefold())
    for text in texts:
        groups[same(text)][bare(text)] += 1
    best = {key: min(spellings, key=lambda t: (-spellings[t], t)) for key, spellings in groups.items()}
    return {text: (best[same(text)], n) for text, n in collections.Counter(texts).items()}


def mapping(df):
    rows = df.collect()
    found = {r["brand"]: (r["standard_brand"], r["rows"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_spellings_of_one_brand(spark):
    # Brand names made up for the test.
    texts = ["Acme", "Acme" + chr(0xA0), "ACME", "ACME", "acme ", "caf" + chr(0xE9), "cafe" + ACCENT, "CAFE" + ACCENT, "cafe", "stra" + chr(0xDF) + "e", "STRASSE"]
    texts += ["a-b", "ab", "a  b", "a b", "", " ", WIDE_BLANK, "x" + chr(0x1C), "x"]
    found = mapping(standard_brands(spark.createDataFrame([(t,) for t in [*texts, None]], "brand string")))
    assert found == expected(texts)
    assert found["acme "] == ("ACME", 1) and found["cafe"] == ("cafe", 1) and found[WIDE_BLANK] == ("", 1)
    assert found["caf" + chr(0xE9)] == found["CAFE" + ACCENT] == ("CAFE" + ACCENT, 1) and found["STRASSE"][0] == found["stra" + chr(0xDF) + "e"][0]
    assert found["x" + chr(0x1C)] == ("x" + chr(0x1C), 1)  # a separator, not white space
    assert standard_brands(spark.createDataFrame([], "brand string")).count() == 0


def test_stored_mapping_covers_every_brand(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        if os.path.exists(f"{folder}/shop_events.parquet"):
            brands = [r["brand"] for r in trends.silver(spark, folder).where("brand is not null").select("brand").collect()]
            assert mapping(trends.standard_brands(spark, folder)) == expected(brands)
