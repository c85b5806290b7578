"""Which web pages to leave out, judged by their addresses alone.

Rules for whole sites or folders come first; the longest one that fits decides.  Other
addresses are searched for the terms of a vocabulary, all at once with an Aho-Corasick
automaton.  One strict term is enough to block a page.  Soft terms are ordinary words
that are telling only together: a page is blocked when ``SOFT_HITS`` different ones of
the same topic occur.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOFT_HITS = 2

# Strict and soft terms by topic.  A term stands between characters that are neither letters
# nor digits; a star at an end lets it continue there.
VOCABULARY = {
    "adult": (
        "*porn* xxx* *hentai* *sexcam* *milf* nsfw camgirl* escorts x-rated erotic* nudes onlyfans",
        "adult adults sex sexy nude naked x xx hot girls cam cams live escort dating fetish amateur teen",
    ),
    "gambling": (
        "*casino* sportsbook* *jackpot* slot-machine* online-betting",
        "bet bets betting odds free bonus spins slots poker roulette blackjack lottery win gambling bookmaker",
    ),
    "medicines": (
        "*viagra* *cialis* *levitra* no-prescription without-prescription",
        "cheap pill pills buy online discount pharmacy drugs meds generic tablets prescription steroids",
    ),
    "spam": (
        "buy-backlinks linkfarm* get-rich-quick keygen* warez*",
        "spam farm seo backlink backlinks links traffic bulk followers clicks crack cracked serial torrent",
    ),
}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), slash + path


class UrlRules:
    """Verdicts for hosts with all their subdomains, limited to paths with a given beginning.

    ``rules`` maps ``host/path`` to a verdict.  Every ending of a host is looked up, so the
    number of rules doesn't matter to the time an address takes.
    """

    def __init__(self, rules: dict[str, str]):
        self.verdicts = rules
        self.by_host = defaultdict(list)
        for rule in sorted(rules, key=len, reverse=True):
            self.by_host[rule.partition("/")[0]].append(rule)

    def longest(self, host: str, path: str) -> str | None:
        fitting, suffix = [], host
        while suffix:
            start = len(suffix)
            fitting += [r for r in self.by_host.get(suffix, ()) if path.startswith(r[start:])][:1]
            suffix = suffix.partition(".")[2]
        return max(fitting, key=len, default=None)


class UrlVocabulary:
    """Finds the terms of a vocabulary like ``VOCABULARY`` in addresses."""

    def __init__(self, vocabulary: dict[str, tuple[str, str]]):
        meanings = defaultdict(list)
        for topic, kinds in vocabulary.items():
            for strict, terms in zip((True, False), kinds):
                for term in terms.split():
                    meanings[term.strip("*")].append((term, topic, strict))
        self.automaton = ahocorasick.Automaton()
        for word, found in meanings.items():
            self.automaton.add_word(word, (len(word), found))
        if meanings:
            self.automaton.make_automaton()

    def terms(self, text: str) -> Iterator[tuple[str, str, bool]]:
        """Term, topic and strictness of every find in lower-case ``text``."""
        if not len(self.automaton):
            return
        for last, (length, found) in self.automaton.iter(text):
            first = last - length + 1
            open_before = first > 0 and text[first - 1].isalnum()
            open_after = last + 1 < len(text) and text[last + 1].isalnum()
            for term, topic, strict in found:
                if (term[0] == "*" or not open_before) and (term[-1] == "*" or not open_after):
                    yield term, topic, strict

    def blocking_terms(self, url: str, host: str, path: str) -> list[str]:
        """The terms that block an address, or none.

        Strict terms count anywhere after the scheme.  Soft terms count in host and path only:
        the query often holds single letters and words of the site's own software.
        """
        plain = lambda text: unquote(text).lower()
        strict = {term for term, _, is_strict in self.terms(plain(url.partition("://")[2] or url)) if is_strict}
        soft = defaultdict(set)
        for term, topic, is_strict in self.terms(plain(host + path)):
            if not is_strict:
                soft[topic].add(term)
        enough = [terms for terms in soft.values() if len(terms) >= SOFT_HITS]
        return sorted(strict.union(*enough))


def judge_url(url: Column, rules: dict[str, str], vocabulary: dict[str, tuple[str, str]] = VOCABULARY) -> Column:
    """Struct of ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``terms``.

    ``verdict`` is that of the longest rule that fits, else ``block`` or ``allow`` by the
    vocabulary; ``terms`` lists the words that led to a block.  Null and text without
    ``://`` have an empty host and path, which no rule fits.  Addresses may have any length.
    """
    site_rules = UrlRules(rules)

    @F.pandas_udf("host string, path string, rule string, verdict string, terms array<string>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = UrlVocabulary(vocabulary)
        for urls in batches:
            rows = []
            for address in urls:
                host, path = split_url(address)
                rule = site_rules.longest(host, path)
                terms = [] if rule else words.blocking_terms(address or "", host, path)
                rows.append((host, path, rule, rules[rule] if rule else "block" if terms else "allow", terms))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict", "terms"])

    return judged(url)


def url_report(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): whether to keep the page, and why."""
    judged = pages.select("page_id", judge_url(F.col("url"), rules).alias("judged"))
    return judged.select("page_id", "judged.*")
