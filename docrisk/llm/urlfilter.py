"""Judge pages by their address with many wildcard patterns at once.

All patterns are packed into one bit-parallel automaton: a bit stands for a
pattern that has been read up to one of its characters. A character of an
address moves all bits of all patterns with a shift and two masks, however many
patterns there are, and a column of addresses moves together. Patterns longer
than a machine word go on in the next one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docrisk.llm.bytehash import blocks

ALLOW, BLOCK = "allow", "block"

# Hosts and paths of pages that hold no prose worth learning from.
JUNK = [
    "*adult*/*", "*porn*/*", "*casino*/*", "*betting*/*", "*escort*/*", "ads.*/*", "*.ads.*/*", "*.doubleclick.*/*",
    "*/login*", "*/signin*", "*/signup*", "*/cart/*", "*/checkout/*", "*/search/*", "*/wp-admin/*", "*/wp-login.php*",
    "*/cgi-bin/*", "*/feed/", "*.jpg", "*.png", "*.gif", "*.zip", "*.exe",
]


class Globs:
    """Patterns over ``host/path``, simulated together.

    ``*`` stands for any run of bytes; before the first ``/`` of a pattern it
    stays within the host. A pattern must fit a whole address.
    """

    def __init__(self, patterns: Sequence[str]):
        own = [p.encode() for p in patterns]
        size = sum(len(p) - p.count(b"*") + 1 for p in own)
        self.words = max(1, -(-size // 64))
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.ends = np.zeros(len(own), np.int64)
        bit = 0
        for number, pattern in enumerate(own):
            self._set(self.start, bit)
            in_host = True
            for byte in pattern:
                if byte == ord("*"):
                    self._set(self.stay, bit)
                    if in_host:
                        self.stay[ord("/"), bit // 64] &= ~(np.uint64(1) << np.uint64(bit % 64))
                else:
                    bit += 1
                    self._set(self.step[byte], bit)
                    in_host = in_host and byte != ord("/")
            self.ends[number] = bit
            bit += 1

    @staticmethod
    def _set(masks: np.ndarray, bit: int) -> None:
        masks[..., bit // 64] |= np.uint64(1) << np.uint64(bit % 64)

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether each text (row) fits each pattern (column)."""
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, left = offsets[:-1][order], -sizes[order]
        state = np.repeat(self.start[None], len(sizes), axis=0)
        for at in range(int(-left[0]) if len(left) else 0):
            live = int(np.searchsorted(left, -at))
            byte, now = data[starts[:live] + at], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[byte]) | (now & self.stay[byte])
        out = np.empty((len(sizes), len(self.ends)), bool)
        out[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1) != 0
        return out


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], junk: Sequence[str] = JUNK, page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict and pattern.

    ``rules`` are pairs of a verdict and ``host/path``. A rule fits its host with
    all subdomains where the address's path starts with its own; the longest
    that fits decides (of equally long ones the first). Other pages are blocked
    if a pattern of ``junk`` fits them, named in ``pattern``, and allowed else.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z lower-cased; the path goes on up to ``?`` or ``#``. An address that
    is null or has no ``://`` has neither, fits no rule and is allowed. Repeated
    rows are judged alike, and an empty table gives an empty result.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule[1]))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # With a dot in front, a host and its subdomains fit one pattern.
    globs = Globs([f"*.{rule}*" for _, rule in ranked] + [p if p[:1] == "*" else f".{p}" for p in junk])
    names = np.array([rule for _, rule in ranked] + [None], object)
    verdicts = np.array([verdict for verdict, _ in ranked] + [ALLOW], object)
    patterns = np.array([*junk, None], object)

    def first(hits: np.ndarray) -> np.ndarray:
        return np.where(hits.any(axis=1), hits.argmax(axis=1), hits.shape[1]) if hits.shape[1] else np.zeros(len(hits), np.int64)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in blocks(batch.column("_address")):
                hits = globs.match(data, offsets)
                rule, pattern = first(hits[:, : len(ranked)]), first(hits[:, len(ranked) :])
                pattern = np.where(rule < len(ranked), len(junk), pattern)
                verdict = np.where(pattern < len(junk), BLOCK, verdicts[rule])
                part = batch.slice(begin, end - begin)
                columns = [part.column(i) for i in range(3)] + [pa.array(x, pa.string()) for x in (names[rule], verdict, patterns[pattern])]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict", "pattern"])

    found = pages.select(F.col(page_id).alias("page_id"), F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1).alias("_rest"))
    host = F.translate(F.regexp_extract("_rest", "^[^/]*", 0), upper, lower)
    cut = found.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(F.regexp_extract("_rest", "(?s)/.*", 0), F.lit("")).alias("path"))
    kind = cut.schema["page_id"].dataType.simpleString()
    return cut.withColumn("_address", F.concat(F.lit("."), "host", "path")).mapInArrow(
        judged, f"page_id {kind}, host string, path string, rule string, verdict string, pattern string"
    )
