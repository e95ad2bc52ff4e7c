"""MinHash groups, collocations and the prefix trie against brute-force versions, on small tables with odd rows."""

import hashlib
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cellframe.llm import collocations, minhash_join, prefix_trie

from .conftest import words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_groups(rows, length, percent):
    sets = []
    for r in rows:
        w = WORD.findall(lower(r.text))
        sets.append({tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            groups[find(i)] = min(groups.get(find(i), r.doc_id), r.doc_id)
    return sorted((str(r.doc_id), len(s), str(groups.get(find(i)) if s else r.doc_id)) for i, (r, s) in enumerate(zip(rows, sets)))


def found_groups(docs, **how):
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in minhash_join.near_duplicate_groups(docs, **how).collect())


def test_groups_match_brute_force(docs, no_docs):
    assert found_groups(docs) == expected_groups(docs.collect(), 4, 80)
    assert minhash_join.near_duplicate_groups(no_docs).count() == 0


def test_crowded_postings_match_brute_force(spark, monkeypatch):
    """Edited copies of one text, most of them near the limit, compared in several blocks."""
    monkeypatch.setattr(minhash_join, "FEW_MEMBERS", 4)
    monkeypatch.setattr(minhash_join, "BLOCK_MEMBERS", 16)
    base, rng, rows = words(150, 5).split(), np.random.default_rng(1), []
    for i in range(90):
        text = list(base)
        for at in rng.integers(0, len(text), i % 11):
            text[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(text)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    expected = expected_groups(table.collect(), 4, 80)
    assert 3 < len({g for _, _, g in expected}) < 80
    assert found_groups(table) == expected


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1 << 63, 9000, dtype=np.uint64)
    b = np.concatenate([a[1000:], rng.integers(0, 1 << 63, 1000, dtype=np.uint64)])
    same = (minhash_join.signature(a) == minhash_join.signature(b)).sum()
    assert minhash_join.least_matches(80) <= same < minhash_join.COORDINATES


def expected_phrases(rows, at_least, most):
    count, total = Counter(), Counter()
    for r in rows:
        lang = r.lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", lower(r.text)):
            w = re.findall(r"[^ \t]+", piece)
            total[lang] += len(w)
            count.update((lang, *w[i:i + n]) for n in range(1, 6) for i in range(len(w) - n + 1))
    phrases = {k: a for k, a in count.items() if len(k) > 2 and a >= at_least}
    inside = {(k[0], *k[i:j]) for k, a in phrases.items() for i in range(1, len(k)) for j in range(i + 2, len(k) + 1)
              if j - i < len(k) - 1 and a >= count[(k[0], *k[i:j])]}
    ranked = {}
    for k, a in phrases.items():
        if k not in inside:
            lang, w = k[0], k[1:]
            cuts = [(count[(lang, *w[:c])], count[(lang, *w[c:])]) for c in range(1, len(w))]
            score, c = min((1000 * a * total[lang] // (l * r), i) for i, (l, r) in enumerate(cuts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), *cuts[c]))
    return {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for lang, found in ranked.items()
            for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])}


def test_collocations_match_brute_force(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 700)
    monkeypatch.setattr(collocations, "HELD", 3000)
    monkeypatch.setattr(collocations, "PART_BYTES", 5000)
    rng = np.random.default_rng(4)
    pool = ["New", "york", "city", "hall", "of", "the", "été", "in,", "so.", "a\tb", "oh  no", "end\n", "x\r"]
    made = [(" ".join(rng.choice(pool, rng.integers(0, 120))), ("en", "fr", None)[i % 3]) for i in range(60)]
    table = docs.select("text", "lang").union(spark.createDataFrame(made, "text string, lang string"))
    found = collocations.collocations(table, at_least=5, most=40)
    expected = expected_phrases(table.collect(), 5, 40)
    assert len(expected) > 60
    assert {tuple(r) for r in found.collect()} == expected
    assert collocations.collocations(no_docs).count() == 0


def test_summaries_keep_all_frequent_keys():
    rng = np.random.default_rng(6)
    parts = []
    for _ in range(30):
        keys, counts = np.unique(np.concatenate([np.arange(20), rng.integers(100, 5000, 400)]).astype(np.uint64), return_counts=True)
        parts.append((keys, counts))
    mass = sum(int(c.sum()) for _, c in parts)
    keys, counts, lost = collocations.merge_summaries(iter(parts), mass // 30 + 1)
    assert len(keys) <= mass // 30 + 1 and 0 < lost < 30
    assert set(range(20)) <= set(keys[counts + lost >= 30].tolist())


def expected_trie(rows, more=()):
    turns = {c: [] for c in {r.conv_id for r in rows} | set(more) if c is not None}
    for r in sorted(rows, key=lambda r: (r.turn is not None, r.turn)):
        if r.conv_id is not None:
            turns[r.conv_id].append((r.role or "", r.text or ""))
    paths = {}
    for c, said in turns.items():
        for d in range(len(said) + 1):
            paths.setdefault(tuple(said[:d]), []).append(c)
    result = []
    for p, convs in paths.items():
        below = [q for q in paths if q[:len(p)] == p]
        leaf = lambda q: not any(len(x) == len(q) + 1 and x[:-1] == q for x in paths)
        saved = sum((len(paths[q]) - 1) * len(WORD.findall(q[-1][1])) for q in below if q)
        ends = ",".join(map(str, sorted(c for c in convs if len(turns[c]) == len(p))))
        result.append((min(convs), len(p), min(paths[p[:-1]]) if p else None, len(convs), sum(len(q) == len(p) + 1 for q in below),
                       sum(map(leaf, below)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


def test_trie_matches_brute_force(spark):
    """Made-up turns; few words each, so that many conversations share openings."""
    rng, rows = np.random.default_rng(8), []
    for c in range(0, 60 * 70_000, 70_000):
        rows += [(c, t, ("user", "assistant", None)[t % 3], ("hi there", "", None, "what is this thing")[int(rng.integers(0, 4)) * (t > 1)], "x")
                 for t in range(int(rng.integers(1, 7)))]
    rows += [(5, None, "user", "first", "x"), (5, 0, "user", "hi there", "x"), (None, 0, "user", "nobody", "x")]
    rows += [(7, t, "user", "again", "x") for t in range(200)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    more = spark.createDataFrame([(6,), (7,), (None,)], "conv_id long")
    expected = expected_trie(table.collect(), (6,))
    for shard_nodes in (500_000, 40):
        found = prefix_trie.prefix_nodes(table, more, shard_nodes).collect()
        assert sorted(map(tuple, found), key=str) == expected
    assert prefix_trie.prefix_nodes(table.filter(F.lit(False))).count() == 0


def test_slots_are_dense_and_verified():
    digests = np.random.default_rng(9).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    table = prefix_trie.SlotTable(digests[:4000])
    assert sorted(table.find(digests[:4000])) == list(range(4000))
    assert (table.find(digests[4000:]) == -1).all()
