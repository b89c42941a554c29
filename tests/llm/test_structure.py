"""URL filters, conversation repair and periodic runs against plain versions."""

from __future__ import annotations

import random
import re
from functools import lru_cache
from hashlib import sha256

import pytest

from docrisk.llm.conversations import repair_conversations, summarise_repairs
from docrisk.llm.jobs import URL_RULES, periodic_runs
from docrisk.llm.periodic import collapse_runs
from docrisk.llm.urlfilter import JUNK, judge_urls


def _glob(pattern: str) -> re.Pattern:
    host, slash, path = pattern.partition("/")
    return re.compile("[^/]*".join(map(re.escape, host.split("*"))) + re.escape(slash) + ".*".join(map(re.escape, path.split("*"))), re.S)


def _verdict(url: str | None) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    whole = re.split("[?#]", rest)[0]
    host, slash, path = whole.partition("/")
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    path = slash + path
    fits = [(len(rule), verdict, rule) for verdict, rule in URL_RULES if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
    if fits:
        _, verdict, rule = max(fits, key=lambda x: x[0])
        return host, path, rule, verdict, None
    junk = [p for p in JUNK if _glob(p if p[0] == "*" else "." + p).fullmatch(f".{host}{path}")]
    return host, path, None, "block" if junk else "allow", junk[0] if junk else None


def test_url_verdicts_equal_plain_version(spark):
    # Made-up addresses with the odd cases: no scheme, no path, ports, many bytes, other letters.
    rng = random.Random(3)
    hosts = ["a.net", "NET", "example.net", "www.Example.NET", "xexample.net", "example.com", "org", "b.org", "ads.b.de", "my-casino.fr", "ä.org", "a.net:80", ""]
    paths = ["", "/", "/en", "/en/", "/en/1", "/EN/1", "/de/x", "/fr/y.jpg", "/x/login?u=1", "/a/feed/", "/a/feed/b", "/net/", "/x\n/cart/", "?q=/en/", "#/en/", "/" + "z" * 70000]
    urls = [None, "", "example.net/en/", "://", "x://a://b.net/"] + [f"{rng.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths]
    rows = spark.createDataFrame([(i % 90, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = sorted(map(tuple, judge_urls(rows, URL_RULES).collect()), key=repr)
    assert got == sorted([(i % 90, *_verdict(u)) for i, u in enumerate(urls)], key=repr)
    assert judge_urls(rows.limit(0), URL_RULES).count() == 0


def _repair(turns: list[tuple]) -> tuple:
    """The row of one conversation, trying all edits."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        last = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "good" if last in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(at: int, before: str, inserted: int) -> tuple:
        after = {"": "u", "s": "u", "a": "u", "u": "a"}[before]
        options = [(0, "", ())] if at == len(turns) and before in ("", "a") else []
        moves = [(3, "I", after, at, {"u": "user:", "a": "assistant:"}[after])] if inserted < 3 else []
        if at < len(turns):
            _, role, text = turns[at]
            more = 3 * (faults[at] == "truncated")
            moves.append((4, "D", before, at + 1, None))
            if faults[at] in ("good", "truncated"):
                moves.append((3 + more, "R", after, at + 1, f"{ {'u': 'user', 'a': 'assistant'}[after]}:{text}"))
                if role[:1] == after or role[:1] == "s" and not before:
                    moves.append((more, "K", role[:1], at + 1, f"{role}:{text}"))
        for cost, edit, state, there, line in moves:
            rest = best(there, state, inserted + 1 if edit == "I" else 0)
            options.append((cost + rest[0], edit + rest[1], (() if line is None else (line,)) + rest[2]))
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = [t for t, _, _ in turns if t is not None]
    initials = [r[:1] for _, r, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def talks() -> dict[int | None, list[tuple]]:
    """Made-up turns with missing, repeated, cut off and wrongly given ones."""
    rng = random.Random(8)

    def turn(at: int) -> tuple:
        role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
        return rng.choice([at, at, at, at + 5, None]), role, rng.choice([f"{at % 7}.", f"{at}!", f"{at}? \n", f"cut {at}", " \t", "", None, "\u00a0"])

    found = {i: [turn(k) for k in range(rng.randint(1, 12))] for i in range(300)}
    found[None] = [turn(k) for k in range(5)]
    found[1000] = [(k, "user", "Again.") for k in range(40)] + [(k, "user", f"{k}.") for k in range(40, 75)]
    found[1001] = [(None, rng.choice(["user", "assistant"]), f"{k}.") for k in range(60)]
    return found


@pytest.mark.parametrize("pieces", [{}, {"piece_bits": 2}, {"piece_bytes": 20}])
def test_repairs_equal_trying_all_edits(spark, talks, pieces):
    rows = [(key, *turn, 0) for key, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int")
    edits = repair_conversations(turns, **pieces)
    got = {r[0]: tuple(r)[1:] for r in summarise_repairs(edits).collect()}
    assert got == {key: _repair(own) for key, own in talks.items()}
    assert summarise_repairs(repair_conversations(turns.limit(0), **pieces)).count() == 0


def _runs(own: list[str]) -> list[tuple]:
    found = {}
    for period in range(1, len(own) // 4 + 1):
        first = 0
        while first < len(own) - period:
            last = first
            while last < len(own) - period and own[last] == own[last + period]:
                last += 1
            if last + period - first >= max(6, 4 * period):
                found.setdefault((first, last + period - first), period)
            first = last + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs_equal_plain_version(spark):
    # Made-up texts, with runs inside runs, at both ends and next to each other.
    rng = random.Random(4)
    texts = [None, "", "  \n", "a " * 6, "a " * 5, "a\x1cb " * 9, "\u00e9 \u00e8 " * 2000 + "end", "a b " * 4 + "a", "x " + "a a b " * 7 + "c"]
    for _ in range(150):
        own = []
        for _ in range(rng.randint(1, 6)):
            base = [rng.choice("abcdefgh"[: rng.choice([2, 8])]) for _ in range(rng.randint(1, 14))]
            own += base * rng.choice([1, 1, 2, 4, 9]) + base[: rng.randint(0, len(base))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(own))
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    brief = {r.doc_id: r for r in periodic_runs(docs).collect()}
    for doc_id, text in enumerate(texts):
        own = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = _runs(own)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert ([tuple(r) for r in got[doc_id].runs], got[doc_id].collapsed) == (runs, kept)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(brief[doc_id])[1:] == (
            len(runs), *best, 1000 * best[1] // best[2] if runs else None, sha256(lines.encode()).hexdigest(), sha256(kept.encode()).hexdigest()
        )
    assert collapse_runs(docs.limit(0)).count() == 0
