"""URL rules as one bit-parallel wildcard automaton.

Every rule is a glob over the canonical URL ``.host/path``: ``*`` stands for
characters other than a slash, ``**`` for any. All globs together are packed
into words of 64 bits, one bit per character. One pass over a URL's bytes
moves all of them forward at once (Shift-And), and a batch of URLs takes each
step together. The rule with the longest text wins; where no site rule fits,
a junk glob blocks the URL, and all else is allowed.

The host is what follows ``://`` up to a slash, question mark, hash or the end,
with A-Z lower-cased; the path goes on to a question mark or hash. URLs that
are null or have no ``://`` have neither, fit no rule and are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.tables import read

#: Rules for a host with its subdomains, and the start of the path.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Hosts that sites of low worth use, with and without a path. A single star never leaves the host.
JUNK_HOSTS = ("spam-farm", "cheap-pills", "casino-win", "free-bets", "ads-track")
JUNK_GLOBS = tuple(f"*{name}.*{path}" for name in JUNK_HOSTS for path in ("", "/**"))


class GlobAutomaton:
    """Finds which of many globs fit whole strings."""

    def __init__(self, globs: list[str]) -> None:
        steps: list[tuple[int | None, int]] = []  # (byte, kind of star before it); the last of each glob takes the end
        first, last = [], []
        for glob in globs:
            first.append(len(steps))
            star = 0
            for part in glob.encode().replace(b"**", b"\0"):
                if part in (0, ord("*")):
                    star = max(star, 2 if part == 0 else 1)
                else:
                    steps.append((part, star))
                    star = 0
            steps.append((None, star))
            last.append(len(steps) - 1)
        self.last = np.array(last)
        words = -(-len(steps) // 64)
        bits = lambda on: np.packbits(np.pad(on, (0, 64 * words - len(on))), bitorder="little").view(np.uint64)
        byte = np.array([-1 if b is None else b for b, _ in steps])
        star = np.array([s for _, s in steps])
        self.begin = bits(np.isin(np.arange(len(steps)), first))
        self.take = np.array([bits(byte == b) for b in range(256)])  # states that read this byte
        self.stay = np.array([bits((star == 2) | ((star == 1) & (b != ord("/")))) for b in range(256)])

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row of booleans per text: which globs fit it."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        data, alive = np.frombuffer(b"".join(texts), np.uint8), lengths[order]
        # A set bit: everything before this character of the glob has been read.
        state = np.repeat(self.begin[None, :], len(texts), axis=0)
        for i in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(-alive, -i, "left"))
            now = state[:n]
            byte = data[starts[:n] + i]
            read = now & self.take[byte]
            moved = read << np.uint64(1)
            moved[:, 1:] |= read[:, :-1] >> np.uint64(63)
            state[:n] = moved | (now & self.stay[byte])
        found = np.empty((len(texts), len(self.last)), bool)
        found[order] = (state[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & np.uint64(1) != 0
        return found


def host_of(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_verdicts(pages: DataFrame, site_rules: dict[str, str] = SITE_RULES, junk_globs: tuple[str, ...] = JUNK_GLOBS) -> DataFrame:
    """``pages`` plus host, path, the winning site rule (or null) and the verdict: allow or block."""
    ranked = sorted(site_rules, key=lambda rule: (-len(rule), rule))
    globs = [f"*.{rule}**" for rule in ranked] + list(junk_globs)

    @F.pandas_udf("int")
    def best_glob(canonical: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = GlobAutomaton(globs)
        for urls in canonical:
            found = automaton.matches([u.encode() for u in urls])
            yield pd.Series(np.where(found.any(axis=1), found.argmax(axis=1), -1)).astype("int32")

    names = F.array(*[F.lit(rule) for rule in ranked], F.lit(None).cast("string"))
    effects = F.array(*[F.lit(site_rules[rule]) for rule in ranked], F.lit("block"))
    at = F.least("_best", F.lit(len(ranked)))
    parts = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = parts.withColumn("_best", best_glob(F.concat(F.lit("."), F.col("host"), F.col("path"))))
    return judged.withColumns({"rule": F.get(names, at), "verdict": F.coalesce(F.get(effects, at), F.lit("allow"))}).drop("_best")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, winning rule and verdict."""
    return with_verdicts(read(spark, root, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
