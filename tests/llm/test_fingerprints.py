from __future__ import annotations

import random
import re

import pytest
import xxhash
from larkspur.llm.fingerprints import close_pairs, document_near_copies, fingerprint, near_copies


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints: dict) -> dict:
    """The smallest key that each key reaches, by comparing all pairs."""
    least = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("crowded", [1, 20, 1_000])
def test_all_close_pairs_are_found(spark, crowded):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(50)} | {0, 2 ** 64 - 1, 7, 2 ** 63}
    for centre in list(prints)[:6]:
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(40)}
        # Many that share one half.
        prints |= {centre ^ rng.getrandbits(6) << 40 for _ in range(40)}
    df = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    found = {frozenset((r.a, r.b)) for r in close_pairs(df, crowded).collect()}
    every = list(prints)
    want = {frozenset((signed(a), signed(b))) for i, a in enumerate(every) for b in every[:i]
            if (a ^ b).bit_count() <= 3}
    assert found == want and len(want) > 100


def test_odd_documents(spark):
    base = " ".join(f"w{i}" for i in range(300))
    texts = [None, "", " \t\n", "One", "one", "one TWO", " one\vtwo ", "É é", base, base.upper(), base + " end", "a\x1cb",
             "x " * 200_000, base, "ab " * 3]
    rows = [(i + 5, t, "kept") for i, t in enumerate(texts)] + [(None, base, "x"), (5, base, "x"), (2 ** 60 + 1, "alone here", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_copies(df).collect()
    assert [fingerprint(t or "") for t in texts] == [signed(plain_fingerprint(t)) for t in texts]
    assert len(got) == len(rows)
    places = groups({(i if k is None else k, i): plain_fingerprint(t) for i, (k, t, _) in enumerate(rows)
                     if k is not None})
    want = sorted((k, f"{plain_fingerprint(rows[i][1]):016x}", places[k, i][0]) for k, i in places)
    assert sorted(tuple(r) for r in got if r.doc_id is not None) == want
    assert [r.component_id for r in got if r.doc_id is None] == [5]
    assert near_copies(df.limit(0)).count() == 0
    unnamed = near_copies(df.where("doc_id IS NULL")).collect()
    assert [(r.doc_id, r.component_id) for r in unnamed] == [(None, None)]


def test_groups_of_all_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    least = groups(prints)
    rows = document_near_copies(spark, small_dir).collect()
    assert sorted(map(tuple, rows)) == sorted((k, f"{p:016x}", least[k]) for k, p in prints.items())
    assert len({r.component_id for r in rows}) < len(rows)


def test_asked_segments_are_not_broadcast(spark):
    pairs = close_pairs(spark.range(1000).withColumnRenamed("id", "print"))
    assert re.search(r"SortMergeJoin \[segment#\d+L?, quarter#\d+L?\]", pairs._jdf.queryExecution().sparkPlan().toString())
