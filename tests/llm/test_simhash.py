"""Close fingerprints on small rows made up here, against a comparison of all pairs."""

import re

import numpy as np
import pytest
import xxhash

from reelwright.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else [0]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def groups_of(prints):
    """For each fingerprint, the first one that links of up to three differing bits reach."""
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def chains(seed, length):
    """Fingerprints that each differ from the one before in one to four bits."""
    rng = np.random.default_rng(seed)
    out = [int(rng.integers(0, 1 << 64, dtype=np.uint64))]
    for _ in range(length - 1):
        out.append(out[-1] ^ sum(1 << int(bit) for bit in rng.choice(64, rng.integers(1, 5), replace=False)))
    return out


def test_documents_are_grouped_by_close_fingerprints(spark):
    rng = np.random.default_rng(5)
    base = [f"w{k}" for k in rng.integers(0, 500, 900)]
    rows = [(k, " ".join(base[:400 * k] + ["other"] + base[400 * k + 1:])) for k in range(3)]
    rows += [(10 + k, " ".join(f"w{w}" for w in rng.integers(0, 500, 40))) for k in range(20)]
    rows += [(50, None), (51, ""), (52, " \n "), (53, "One two"), (54, "one\ttwo"), (55, "é É"), (54, "one two"),
             (None, "a b c"), (56, "word " * 200_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, print int")
    got = simhash.similar_fingerprints(docs).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    group = groups_of(prints)
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g), key=lambda i: (i is None, i)) for g in group}
    want = [(i, simhash.signed(p), least[g]) for (i, _), p, g in zip(rows, prints, group)]
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got), key=repr) == sorted(want, key=repr)
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [2, simhash.CROWDED])
def test_no_link_is_missed_however_crowded_a_region_is(spark, crowded):
    prints = sorted({p for seed in range(12) for p in chains(seed, 25)})
    table = spark.createDataFrame([(simhash.signed(p), k) for k, p in enumerate(prints)], "print bigint, first bigint")
    edges = simhash.fingerprint_links(table, crowded).collect()
    assert all((prints[e.a] ^ prints[e.b]).bit_count() <= 3 for e in edges)
    group = list(range(len(prints)))
    for a, b in edges:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    assert group == groups_of(prints)
