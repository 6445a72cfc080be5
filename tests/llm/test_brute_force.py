"""Spans, language model scores and near copies against plain Python that follows their definitions."""

import collections
import hashlib
import math
import os
import random
import re
import time

import pytest

from shoplens.llm import jobs, ngram_model, personal_data, shingle_join


def _luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def _digits(text):
    return len(re.sub("[^0-9]", "", text))


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= _digits(m[0]) <= 19 and _luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= _digits(m[0]) <= 15),
}
SECRETS = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def _digest(text, patterns, by_kind):
    spans = [(kind, m.start(), m.end()) for kind, (pattern, right) in patterns.items() for m in re.finditer(pattern, text or "") if right(m)]
    if not by_kind:
        spans.sort(key=lambda s: (s[1], list(patterns).index(s[0])))
    return [sum(s[0] == kind for s in spans) for kind in patterns], hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


@pytest.mark.parametrize("query, patterns, by_kind", [(jobs.personal_data_spans, PERSONAL, True), (jobs.secrets, SECRETS, False)])
def test_base_spans_of_every_document(spark, sf0001, odd_dir, query, patterns, by_kind):
    for folder in (sf0001, odd_dir):
        if os.path.exists(f"{folder}/documents.parquet"):
            texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
            wanted = sorted((r["doc_id"], *_digest(r["text"], patterns, by_kind)) for r in texts)
            found = sorted((r["doc_id"], [r[f"n_{kind}"] for kind in patterns], r["base_sha256"]) for r in query(spark, folder).collect())
            assert found == wanted and any(sum(counts) for _, counts, _ in wanted)


def test_a_text_full_of_addresses(spark):
    # Addresses made up for the test.
    text = " ".join(f"user{i}@example.com" for i in range(30_000))
    began = time.monotonic()
    spans = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["spans"]
    assert [(s["start"], s["stop"]) for s in spans] == [m.span() for m in re.finditer(r"\S+", text)]
    assert time.monotonic() - began < 60  # minutes, if time grew with the square of the matches


def _discounts(counts):
    n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
    share = n[0] / (n[0] + 2 * n[1])
    return [0, 1 - 2 * share * n[1] / n[0], 2 - 3 * share * n[2] / n[1], 3 - 4 * share * n[3] / n[2]]


def test_language_model_equals_plain_kneser_ney(spark):
    pick = random.Random(11)
    texts = [" ".join(f"w{int(pick.expovariate(0.05))}" for _ in range(pick.randrange(60))) for _ in range(150)]
    pairs = collections.Counter(p for t in texts for p in zip(["<s>", *t.split()], [*t.split(), "</s>"]))
    firsts, before = collections.Counter(), collections.Counter(w for _, w in pairs)
    for (v, _), n in pairs.items():
        firsts[v] += n
    d, e = _discounts(pairs.values()), _discounts(before.values())
    spread = sum(e[min(n, 3)] for n in before.values()) / len(pairs) / (len(before) + 1)

    def chance(v, w):
        single = (before[w] - e[min(before[w], 3)]) / len(pairs) + spread
        if not firsts[v]:
            return single
        rest = sum(d[min(n, 3)] for (a, _), n in pairs.items() if a == v) / firsts[v]
        return (pairs[v, w] - d[min(pairs[v, w], 3)]) / firsts[v] + rest * single

    for v in ("<s>", "w0", "w9", "never"):
        assert sum(chance(v, w) for w in [*before, "never"]) == pytest.approx(1)
    model = ngram_model.fit_ngrams(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    asked = [*texts[:40], "", "never", "w0 never w0 w1", "W1 w2"]
    found = dict(ngram_model.score_ngrams(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).select("doc_id", "score").collect())
    for i, text in enumerate(asked):
        words = text.lower().split()
        assert found[i] == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip(["<s>", *words], [*words, "</s>"])))


def test_one_row_stays_of_each_group_of_copies(spark):
    pick = random.Random(3)
    base, other, third = (" ".join(f"w{pick.randrange(500)}" for _ in range(100)) for _ in range(3))
    near = base.replace(base.split()[50], "changed", 1)
    rows = [(5, base, "a"), (2, near, "b"), (2, near, "b"), (5, other, "c"), (7, third, "d"), (7, third, "d"), (None, third, "e"), (8, None, "f"), (8, None, "f"), (9, " ", "g")]
    # Texts that only rows without an id hold.
    nameless = " ".join(f"n{i}" for i in range(60))
    rows += [(None, nameless, "h"), (None, nameless + " more", "i"), (None, nameless, "h")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    kept = shingle_join.distinct_documents(frame)
    found = sorted(r["row_key"] for r in kept.collect())
    assert kept.columns == frame.columns and found in (["b", "c", "d", "f", "f", "g", last] for last in "hi")
    assert shingle_join.distinct_documents(frame.limit(0)).count() == 0
