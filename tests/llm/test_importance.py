"""Draws by likeness to a target on small texts made up here, against plain formulas."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelwright.llm import importance


def plain_features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in range(1, longest + 1)
                   for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_formulas(spark, longest):
    rng = np.random.default_rng(3)
    rows = [(k, " ".join(f"word{w}" for w in rng.integers(0, 40 + k, rng.integers(15, 60)))) for k in range(60)]
    rows += [(70, None), (71, ""), (72, "--,--"), (73, "Straße ÉCOLE; x-1 " * 9), (74, "long " * 100_000 + "x" * 100_000),
             (75, "\0a\x7fb")]
    target = [("word1 word2 word3, word5!",), (None,), ("école x 1",)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, score int")
    got = importance.resample(docs, spark.createDataFrame(target, "text string"), longest=longest, percent=30).collect()

    found = {i: plain_features(t, longest) for i, t in rows}
    source = Counter(b for _, f in found.values() for b in f)
    aim = Counter(b for t, in target for b in plain_features(t, longest)[1])
    s, t = source.total(), aim.total()
    want = {}
    for i, (_, f) in found.items():
        gain = [math.floor(1000 * math.log((aim[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in f]
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain) // len(gain) if gain else 0
        want[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    able = sorted((i for i in found if len(found[i][0]) >= 20), key=lambda i: (-want[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(able[:len(able) * 30 // 100])}
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == \
        {i: (*w, ranks.get(i)) for i, w in want.items()}


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30)], "doc_id bigint, text string")
    nothing = docs.select("text").limit(0)
    got = importance.resample(docs, nothing, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3]
    assert importance.resample(docs.limit(0), nothing).count() == 0


def test_words_outside_a_full_dictionary_count_too(monkeypatch):
    monkeypatch.setattr(importance, "MOST_WORDS", 3)
    dictionary = importance.Dictionary()
    for text in ["a b c d e f", "f e d c b a zz", "zz a"]:
        crcs, _, words = importance.features(pa.array([text, "b"]), dictionary, 1)
        assert crcs.tolist() == [zlib.crc32(w.encode()) for w in text.split() + ["b"]]
        assert words.tolist() == [len(text.split()), 1]
