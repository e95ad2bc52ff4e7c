"""Text operators on very long and on repetitive inputs, against brute-force versions."""

import random
import re

import pytest

from cellframe.llm import quality_rules, secret_scan, url_filters

from .conftest import words

RULES = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("a.b.com", "/x/y", "allow"), ("b.com", "/x/y/z/", "block"), ("net", "", "block")]


def judged(url):
    """(rule, verdict) by trying every rule."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url)
    host, path = found.groups() if found else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, "allow")


def test_urls_match_brute_force(spark):
    rng = random.Random(5)
    urls = ["http://" + ".".join(rng.choices(["a", "b", "c", ""], k=rng.randint(0, 3)) + [rng.choice(["com", "net", "b.com", "a.b.com"])])
            + "".join("/" + rng.choice(["x", "y", "z", ""]) for _ in range(rng.randint(0, 5))) + rng.choice(["", "?/x/", "#"]) for _ in range(400)]
    urls += ["http://" + "a." * 25_000 + "b.com/x" + "/y" * 25_000, "http://net" + "/" * 100_000]
    found = url_filters.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                                   spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {i: judged(u) for i, u in enumerate(urls)}


def test_no_rules_leave_the_default(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    assert [(r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules, "block").collect()] == [(None, "block")]


def made_up_secrets(n, seed):
    """Made-up keys, labelled and not, some of them touching."""
    rng = random.Random(seed)
    key = lambda k: "".join(rng.choices("abcdefABCDEFxyz0123456789", k=k))
    forms = [lambda: key(30), lambda: "token=" + key(20), lambda: "AKIA" + key(20).upper(), lambda: "%020x" % rng.getrandbits(80), lambda: "plain"]
    return "".join(rng.choice(forms)() + rng.choice([" ", "/", "\n", ""]) for _ in range(n))


@pytest.mark.parametrize("seed", range(20))
def test_unlabelled_keys_keep_clear_of_other_secrets(seed):
    text = made_up_secrets(60, seed)
    find = lambda key_like: secret_scan.find_candidates(text, secret_scan._compiled(), re.compile(key_like))
    labelled = find("(?!)")
    keys = [(m.start(), m.end(), "key", m[0]) for m in re.finditer(secret_scan.KEY_LIKE, text) if secret_scan._key_like(m[0])
            and not any(a < m.end() and m.start() < b for a, b, _, _ in labelled)]
    found = find(secret_scan.KEY_LIKE)
    assert [x for x in found if x[2] == "key"] == keys and [x for x in found if x[2] != "key"] == labelled


def test_a_text_of_keys_only_is_scanned_and_redacted(spark):
    text = made_up_secrets(100_000, 1)
    found = secret_scan.find_candidates(text, secret_scan._compiled(), re.compile(secret_scan.KEY_LIKE))
    assert len(found) > 50_000
    clean = secret_scan.redact(text, [f[0] for f in found], [f[1] for f in found], "#")
    covered = bytearray(len(text))
    for start, end, _, _ in found:
        covered[start:end] = b"\1" * (end - start)
    assert clean.replace("#", "") == "".join(c for c, gone in zip(text, covered) if not gone)


def test_repetitive_texts_are_counted_like_brute_force(spark):
    rng = random.Random(2)
    texts = ["\n".join(" ".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(rng.randint(1, 12))) for _ in range(150)]
    expected = {}
    for i, text in enumerate(texts):
        w, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        runs = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        repeated = {k + j for k, x in enumerate(runs) if runs.count(x) > 1 for j in range(8)}
        expected[i] = len(w), len(repeated), len(lines) - len(set(lines))
    assert sum(1 for _, repeated, _ in expected.values() if repeated) > 20
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id: (r.n_words, r.n_repeat_words, r.n_dup_lines) for r in quality_rules.text_statistics(docs).collect()} == expected


def test_small_groups_are_judged_by_themselves(spark):
    """Loud texts are usual in one source and stand out in the other, though both have few documents."""
    loud = lambda i: words(80, i).upper().replace(" ", "! ")
    rows = [(i, words(80, i), "en", "calm") for i in range(40)] + [(100 + i, loud(i), "en", "loud") for i in range(40)] + [(900, loud(900), "en", "calm")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in quality_rules.judge_quality(docs).filter("not kept").collect()] == [900]
