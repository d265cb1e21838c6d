"""Allow and block rules for web addresses, matched all at once by a bit-parallel automaton.

A rule such as ``example.com/en/`` covers the host ``example.com``, its subdomains,
and every path that starts with ``/en/``. As a glob over the canonical address
(a dot, the host, the path) it reads ``*.example.com/en/*``, where the first star
stays within the host. Each glob takes one bit per character in a row of 64-bit
words; a character of the address moves the bits of all rules by one shift, one
AND and one OR (Shift-And). A batch of addresses advances in step, so the work per
character is a few vector operations whatever the number of addresses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.llm.frames import add_columns, read

ALLOW, BLOCK = "allow", "block"

RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
]

FIELDS = [
    T.StructField("rule", T.StringType()),
    T.StructField("verdict", T.StringType()),
]


class GlobAutomaton:
    """All rules as one bit row: ``step`` masks, host-star loops, start and accept bits.

    Characters are UTF-8 bytes. Rules are laid out from the longest to the shortest,
    so the first accepting bit belongs to the longest rule that fits.
    """

    def __init__(self, rules: list[tuple[str, str]]):
        ordered = sorted(rules, key=lambda r: -len(r[1]))
        self.rules = [r[1] for r in ordered] + [None]
        self.verdicts = [r[0] for r in ordered]
        # One bit for the star before the dot, then one for each character.
        sizes = [len(f".{r[1]}".encode()) + 1 for r in ordered]
        self.words = max(1, -(-sum(sizes) // 64))
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.accept: list[tuple[int, np.uint64]] = []
        at = 0
        for (_, rule), size in zip(ordered, sizes, strict=True):
            word, bit = self._bit(at)
            self.start[word] |= bit
            for c in range(256):
                if c != ord("/"):
                    self.stay[c, word] |= bit
            for k, c in enumerate(f".{rule}".encode(), 1):
                word, bit = self._bit(at + k)
                self.step[c, word] |= bit
            for c in range(256):  # the closing star keeps a rule accepted to the end
                self.stay[c, word] |= bit
            self.accept.append((word, bit))
            at += size

    @staticmethod
    def _bit(at: int) -> tuple[int, np.uint64]:
        return at // 64, np.uint64(1) << np.uint64(at % 64)

    def match(self, addresses: list[bytes]) -> np.ndarray:
        """The index of the longest rule that fits each address; ``len(verdicts)`` if none."""
        order = np.argsort([-len(a) for a in addresses], kind="stable")
        lengths = np.array([len(addresses[i]) for i in order])
        state = np.tile(self.start, (len(addresses), 1))
        one, top = np.uint64(1), np.uint64(63)
        flat = np.frombuffer(b"".join(addresses[i] for i in order), np.uint8)
        begins = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else lengths
        for k in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-lengths, -k, side="left"))  # addresses longer than k
            c = flat[begins[:live] + k]
            now = state[:live]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:live] = (moved & self.step[c]) | (now & self.stay[c])
        found = np.full(len(addresses), len(self.verdicts))
        for rule in range(len(self.verdicts) - 1, -1, -1):
            word, bit = self.accept[rule]
            found[(state[:, word] & bit) != 0] = rule
        back = np.empty_like(found)
        back[order] = found
        return back


def canonical_parts(url):
    """The host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def filter_urls(
    pages: DataFrame, rules: list[tuple[str, str]] = RULES, otherwise: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and its ``verdict`` to each page.

    A page that no rule fits gets a NULL rule and the verdict ``otherwise``; so does one
    whose ``url`` is NULL or has no ``://`` (empty host and path). Repeated rows are judged
    alike. An input column named like a new one is replaced. Of equal rules the first counts.
    """
    host, path = canonical_parts(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    rules = list({r[1]: r for r in reversed(rules)}.values())[::-1]

    def start():
        automaton = GlobAutomaton(rules)
        names = pa.array(automaton.rules, pa.string())
        verdicts = pa.array([*automaton.verdicts, otherwise], pa.string())

        def judge(batch: pa.RecordBatch) -> list[pa.Array]:
            parts = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)
            found = pa.array(automaton.match([f".{h}{p}".encode() for h, p in parts]))
            return [names.take(found), verdicts.take(found)]

        return judge

    return add_columns(pages, start, FIELDS)


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages the address rules allow: page_id, host, path, rule, verdict."""
    return filter_urls(read(spark, tables_dir, "pages").select("page_id", "url")).drop("url")
