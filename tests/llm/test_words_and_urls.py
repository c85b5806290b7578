"""URL verdicts, divergence of sources and spelling variants, against brute force.

All addresses, texts and misspellings in this file are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from martlake.llm import spellings, url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def verdicts(spark, urls, rules=RULES):
    rows = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(urls)], "page_id int, url string, host string, rule string")
    return [r[1:] for r in sorted(url_filter.url_report(rows, rules).collect())]


def test_site_rules(spark):
    found = verdicts(spark, [
        "https://Blog.Example.NET/en/1?x=1", "http://example.net/de/", "http://badexample.com/de/", "http://a.example.com/de/x#y",
        "http://casino.org/fr/1", "http://example.net", "http://example.net?/en/", "no address", "", None, "://", "x://É.net/a?",
        "http://example.net/EN/",
    ])
    assert [r[:4] for r in found] == [
        ("blog.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"),
        ("badexample.com", "/de/", None, "allow"), ("a.example.com", "/de/x", "example.com/de/", "block"),
        ("casino.org", "/fr/1", "org/fr/", "allow"), ("example.net", "", None, "allow"), ("example.net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("É.net", "/a", "net/", "block"), ("example.net", "/EN/", "net/", "block"),
    ]


def test_vocabulary_needs_one_strict_or_several_soft_terms(spark):
    blocked = ["http://best-casinos.com/", "http://a.com/cheap-pills", "http://free.com/bets", "http://a.com/?q=porn", "http://a.com/%70orn"]
    allowed = ["http://essex.gov.uk/adult-education", "http://a.com/free-range-farm", "http://a.com/free/free?s=bet", "http://a.com/" + "word-" * 100_000]
    found = verdicts(spark, blocked + allowed)
    assert [r[3] for r in found] == ["block"] * len(blocked) + ["allow"] * len(allowed)
    assert found[1][4] == ["cheap", "pills"]
    assert verdicts(spark, []) == []


def expected_divergence(rows, least):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        words = term.findall((text or "").translate(small))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {source: c for (other, source), c in counts.items() if other == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        share = {source: shares(count) for source, count in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for source, count in groups.items():
            pairs = [(-sum(differ(share[source][t], share[o][t]) for t in kept), o.encode()) for o in groups if o != source]
            terms = [(-differ(share[source][t], whole[t]), t.encode()) for t in kept if count[t] and share[source][t] > whole[t]]
            for part, ranked in ("pair", sorted(pairs)), ("term", sorted(terms)[:10]):
                out |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(ranked)}
    return out


def expected_spellings(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall(r"[A-Za-z\u00C0-\u00FF]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if check % 97 == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    form, others = {}, {}
    for word, n in words.items():
        others[word] = [(-words[w], w) for w in words if near(word, w)]
        best = min(others[word], default=(0, None))
        form[word] = best[1] if -best[0] >= 2 * n else None
    result = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        result.add((word, form[word], root, n, len(others[word]), words.get(form[word])))
    return result


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spellings, "_HELD", 100)
    rng = random.Random(7)
    words = ["letters", "Ändern", "bananas", "ÀÉÎÕÜ", "abcde", "zzzzz"]
    for _ in range(120):  # chains of misspellings, rarer step by step
        word = rng.choice(words)
        at = rng.randrange(len(word) + 1)
        words.append(word[:at] + rng.choice(["", "e", "ß", "n"]) + word[at + rng.randint(0, 1):])
    rows = [(k, " ".join(rng.choices(words, [1 / (j + 1) for j in range(len(words))], k=60)) + rng.choice("1 ×字")) for k in range(200)]
    rows += [(None, "abcde"), (7, None), (8, ""), (9, "Letters " * 300_000), (9, "q" * 100_000 + " 字" * 3)]
    table = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, n int, word string")
    found = spellings.spelling_variants(table).collect()
    assert len(found) == len(set(found))
    expected = expected_spellings(rows)
    assert set(map(tuple, found)) == expected
    assert len({r[2] for r in expected}) < len(expected) and any(r[1] != r[2] for r in expected if r[1])
    assert spellings.spelling_variants(table.limit(0)).count() == 0
