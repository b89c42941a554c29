"""Repair the turn structure of damaged conversations at the least cost.

A good conversation is a system turn or none, then user and assistant turns in
pairs. Every turn becomes one symbol of its role and fault; equal symbols in a
row are one run. What a run costs between any two states of a conversation is a
power of one small matrix, in which sums take the place of products and minima
that of sums, so long runs take a few steps. From the costs of all that follows,
the edits are then chosen from the first turn to the last.

Most conversations are short and are repaired by the task that holds them. Those
over ``2**PIECE_BITS`` turns or ``PIECE_BYTES`` bytes are cut into pieces, which
many tasks handle: a piece has one matrix too.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrisk.session import materialize, scratch_dir

PIECE_BITS = 16
PIECE_BYTES = 32 << 20
SPACES = " \t\n\x0b\f\r"

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
GOOD, BLANK, DUPLICATE, TRUNCATED = range(4)

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_STATES = range(4)
_NEVER = 1 << 60
# The state after the one turn that a user or assistant can take in each state, and its role.
_NEXT = (2, 2, 3, 2)
_ROLE = ("user", "user", "assistant", "user")
_DONE = (0, _NEVER, _NEVER, 0)

Matrix = tuple[tuple[int, ...], ...]
Costs = tuple[int, ...]


def _symbol(role: str, fault: int) -> str:
    """``x`` for a turn that must go; else its role's initial, in upper case if it is cut off."""
    if fault in (BLANK, DUPLICATE):
        return "x"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial.upper() if fault == TRUNCATED else initial


def _kept(symbol: str, state: int) -> int | None:
    """The state after keeping a turn as it is, if it may stand there."""
    after = {"s": 1, "u": 2, "a": 3}.get(symbol.lower())
    return after if after == _NEXT[state] or after == 1 and state == 0 else None


def _times(first: Matrix, second: Matrix) -> Matrix:
    return tuple(tuple(min(_NEVER, *(row[k] + second[k][j] for k in _STATES)) for j in _STATES) for row in first)


def _ahead(matrix: Matrix, costs: Costs) -> Costs:
    """Costs from each state before a stretch, given those after it."""
    return tuple(min(_NEVER, *(row[k] + costs[k] for k in _STATES)) for row in matrix)


_SAME: Matrix = tuple(tuple(0 if i == j else _NEVER for j in _STATES) for i in _STATES)


def _inserts() -> Matrix:
    once = tuple(tuple(0 if i == j else INSERT_COST if j == _NEXT[i] else _NEVER for j in _STATES) for i in _STATES)
    return _times(_times(once, once), once)


@lru_cache(maxsize=None)
def _power(symbol: str, bit: int) -> Matrix:
    """Least costs between states over 2**bit equal turns, with inserts before each."""
    if bit:
        half = _power(symbol, bit - 1)
        return _times(half, half)
    rows = []
    for state in _STATES:
        row = [_NEVER] * 4
        row[state] = DELETE_COST
        if symbol != "x":
            more = TRUNCATED_COST if symbol.isupper() else 0
            row[_NEXT[state]] = min(row[_NEXT[state]], REROLE_COST + more)
            if (after := _kept(symbol, state)) is not None:
                row[after] = min(row[after], more)
        rows.append(tuple(row))
    return _times(_inserts(), tuple(rows))


def runs(symbols: str) -> list[tuple[str, int]]:
    """Equal symbols in a row, with their number."""
    cuts = [i for i in range(1, len(symbols)) if symbols[i] != symbols[i - 1]]
    return [(symbols[a], b - a) for a, b in zip([0, *cuts], [*cuts, len(symbols)])] if symbols else []


def _bits(length: int) -> Iterable[int]:
    return (bit for bit in range(length.bit_length()) if length >> bit & 1)


def stretch(symbols: str) -> Matrix:
    """Least costs between states over all these turns."""
    out = _SAME
    for symbol, length in runs(symbols):
        for bit in _bits(length):
            out = _times(out, _power(symbol, bit))
    return out


# What is left to pay from each state when no turn follows.
_END = _ahead(_inserts(), _DONE)


@lru_cache(maxsize=1 << 16)
def _turn(symbol: str, after: Costs) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """Costs before a turn, given those after it, less the smallest; and from each
    state the edits up to this turn that keep the least cost, the first in
    alphabetical order, with the state after them."""
    before, more, steps = _ahead(_power(symbol, 0), after), TRUNCATED_COST if symbol.isupper() else 0, []
    for state in _STATES:
        edits, cost = "", before[state]
        while cost != DELETE_COST + after[state] and cost == INSERT_COST + before[_NEXT[state]]:
            edits, cost, state = edits + "I", cost - INSERT_COST, _NEXT[state]
        kept = _kept(symbol, state)
        if cost == DELETE_COST + after[state]:
            steps.append((edits + "D", state))
        elif kept is not None and cost == more + after[kept]:
            steps.append((edits + "K", kept))
        else:
            steps.append((edits + "R", _NEXT[state]))
    return tuple(c - min(before) for c in before), tuple(steps)


def choose(symbols: str, after: Costs = _END, state: int = 0) -> tuple[list[str], int]:
    """For each turn the edits up to it, and the state after the last.

    ``after`` holds the costs of all that follows, from each state. Edits are
    K(eep), R(erole), D(elete) and I(nsert); all but inserts take one turn.
    """
    plans, found = [], runs(symbols)
    for symbol, length in reversed(found):
        costs = tuple(c - min(after) for c in after)
        for _ in range(length):
            costs, steps = _turn(symbol, costs)
            plans.append(steps)
        for bit in _bits(length):
            after = _ahead(_power(symbol, bit), after)
    edits = []
    for steps in reversed(plans):
        edit, state = steps[state]
        edits.append(edit)
    return edits, state


def _faults(role: Column, text: Column) -> Column:
    """The fault that a turn has by itself."""
    last = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    return F.when(last == "", BLANK).when(last.isin(".", "!", "?"), GOOD).otherwise(TRUNCATED)


_EDITED = "turn long, fault int, old_role string, edit string, role string, text string"
_ORDER = ["turn", "role", "_head", "_hash"]


class _Writer:
    """Rows of edits, sent in batches."""

    names = ["conv_id", "turn", "fault", "old_role", "edit", "role", "text"]

    def __init__(self, kind: pa.DataType):
        self.types, self.rows, self.size = [kind, pa.int64(), pa.int32(), *[pa.string()] * 4], [], 0

    def add(self, key: object, turn: int | None, fault: int, role: str, text: str, edits: str, state: int) -> int:
        """Writes one turn with the inserts beside it; returns the state after them."""
        for edit in edits:
            if edit == "I":
                self.rows.append((key, None, None, None, "I", _ROLE[state], ""))
                state = _NEXT[state]
                continue
            new = None if edit == "D" else _ROLE[state] if edit == "R" else role
            self.rows.append((key, turn, fault, role, edit, new, None if edit == "D" else text))
            state = state if edit == "D" else _NEXT[state] if edit == "R" else _kept(_symbol(role, GOOD), state)
        self.size += len(text) + 64
        return state

    def close(self, key: object, state: int) -> None:
        """Ends a conversation with a whole pair of turns."""
        while _DONE[state]:
            state = self.add(key, None, GOOD, "", "", "I", state)

    def full(self, least: int = 1 << 22) -> Iterator[pa.RecordBatch]:
        if self.rows and self.size >= least:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*self.rows), self.types)], self.names)
            self.rows, self.size = [], 0


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
    """(conversation, its next rows) in order; a conversation may come in several parts."""
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        first, keys = 0, columns[0]
        for at in range(1, len(keys) + 1):
            if at == len(keys) or keys[at] != keys[first]:
                yield keys[first], list(zip(*(c[first:at] for c in columns[1:])))
                first = at


def _repair_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs whole conversations that fit into memory, each in order."""
    writer, held, now = None, [], None

    def repaired() -> None:
        seen, symbols, faults = set(), [], []
        for _, fault, role, text in held:
            if fault != BLANK:
                name = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
                fault = DUPLICATE if name in seen else fault
                seen.add(name)
            faults.append(fault)
            symbols.append(_symbol(role, fault))
        state = 0
        for (turn, _, role, text), fault, edits in zip(held, faults, choose("".join(symbols))[0]):
            state = writer.add(now, turn, fault, role, text, edits, state)
        writer.close(now, state)

    def checked() -> Iterator[pa.RecordBatch]:
        nonlocal writer
        for batch in batches:
            writer = writer or _Writer(batch.schema.field(0).type)
            yield batch

    for key, rows in _groups(checked()):
        if held and key != now:
            repaired()
            held = []
            yield from writer.full()
        now = key
        held += rows
    if held:
        repaired()
        yield from writer.full(0)


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    piece_bits: int = PIECE_BITS, piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """One row per edit, conversation by conversation and in order: conv_id, turn,
    fault, old_role, edit, role and text.

    Rows whose ``edit`` is not ``D`` are the repaired conversation. Turns count in
    the order of ``turn``, nulls first; those of one number by role and text.
    A turn's fault is ``BLANK`` without any text, else ``DUPLICATE`` if the
    conversation had its role and text before, else ``TRUNCATED`` if it does not
    end in ``.``, ``!`` or ``?``. Blank and repeated turns are deleted.

    Null roles and texts count as empty. Rows without a conversation are one
    conversation. An empty table gives an empty result. All rows of a
    conversation stand together in one partition.
    """
    own = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    own = own.withColumns({"_fault": _faults(F.col("role"), F.col("text")), "_head": F.left("text", F.lit(100)), "_hash": F.xxhash64("text")})
    schema = f"conv_id {own.schema['conv_id'].dataType.simpleString()}, {_EDITED}"
    sizes = own.groupBy("conv_id").agg(F.count("*").alias("_turns"), F.sum(F.octet_length("text")).alias("_bytes"))
    # Each of these stands for a whole piece at least, so they are few.
    long = sizes.filter((F.col("_turns") > 1 << piece_bits) | (F.col("_bytes") > piece_bytes)).select(F.col("conv_id").alias("_long"))
    is_long = F.col("conv_id").eqNullSafe(F.col("_long"))
    some = not (long := materialize(long)).isEmpty()
    short = own.join(F.broadcast(long), is_long, "left_anti") if some else own
    short = short.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER).select("conv_id", "turn", "_fault", "role", "text")
    done = short.mapInArrow(_repair_short, schema)
    return done.unionByName(_repair_long(own.join(F.broadcast(long), is_long, "left_semi"), schema, piece_bits)) if some else done


def _repair_long(own: DataFrame, schema: str, piece_bits: int) -> DataFrame:
    """Repairs conversations piece by piece: costs pass from the last piece to the
    first, then states from the first to the last."""
    spark = own.sparkSession
    folder = scratch_dir(spark, f"turns-{uuid.uuid4().hex}")
    # Equal turns are told apart by a number, so that no range of the order grows without bound.
    own.withColumn("_tie", F.monotonically_increasing_id()).orderBy("conv_id", *_ORDER, "_tie").withColumn(
        "_at", F.monotonically_increasing_id()
    ).drop("_tie", "_head").write.parquet(folder)
    placed = spark.read.parquet(folder)
    firsts = placed.filter(F.col("_fault") != BLANK).groupBy("conv_id", "role", F.md5("text").alias("_text")).agg(F.min("_at").alias("_at"))
    turns = placed.select("conv_id", "_at", "role", "_fault").join(firsts.select("_at", F.lit(True).alias("_first")), "_at", "left")
    fault = F.when((F.col("_fault") == BLANK) | F.col("_first"), F.col("_fault")).otherwise(DUPLICATE)
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    symbol = F.when(fault.isin(BLANK, DUPLICATE), "x").when(fault == TRUNCATED, F.upper(initial)).otherwise(initial)
    piece = F.shiftright("_at", piece_bits)
    listed = F.array_sort(F.collect_list(F.struct("_at", fault.alias("fault"), symbol.alias("symbol"))))
    pieces = turns.groupBy("conv_id", piece.alias("_piece")).agg(listed.alias("_turns"))
    pieces = materialize(pieces.withColumn("_symbols", F.array_join("_turns.symbol", "")))

    def costs(group: pa.Table) -> pa.Table:
        """What is left to pay after each piece of a conversation."""
        order = sorted(zip(group["_key"].to_pylist(), group["_costs"].to_pylist()), reverse=True)
        after, out = _END, []
        for key, flat in order:
            out.append((key, after))
            after = _ahead(tuple(tuple(flat[4 * i : 4 * i + 4]) for i in _STATES), after)
        return pa.table({"_key": [k for k, _ in out], "_after": pa.array([a for _, a in out], pa.list_(pa.int64()))})

    def states(group: pa.Table) -> pa.Table:
        """The state in which each piece of a conversation begins."""
        state, out = 0, []
        for key, ends in sorted(zip(group["_key"].to_pylist(), group["_ends"].to_pylist())):
            out.append((key, state))
            state = ends[state]
        return pa.table({"_key": [k for k, _ in out], "_state": pa.array([s for _, s in out], pa.int32())})

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = [[c for row in stretch(symbols) for c in row] for symbols in batch.column("_symbols").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("_key"), pa.array(flat, pa.list_(pa.int64()))], ["conv_id", "_key", "_costs"])

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = [[choose(symbols, tuple(after), s) for s in _STATES] for symbols, after in zip(batch.column("_symbols").to_pylist(), batch.column("_after").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("_key"), pa.array([[end for _, end in p] for p in plans], pa.list_(pa.int32())),
                 pa.array([[edits for edits, _ in p] for p in plans], pa.list_(pa.list_(pa.string())))],
                ["conv_id", "_key", "_ends", "_edits"],
            )

    kind = schema.split(",")[0]
    # A piece is known by its first turn. A conversation has one row for each piece, so these groups stay small.
    pieces = pieces.withColumn("_key", F.col("_turns")[0]["_at"])
    after = pieces.select("conv_id", "_key", "_symbols").mapInArrow(measured, f"{kind}, _key long, _costs array<long>").groupBy("conv_id").applyInArrow(costs, "_key long, _after array<long>")
    plans = materialize(
        pieces.select("conv_id", "_key", "_symbols").join(after, "_key").mapInArrow(planned, f"{kind}, _key long, _ends array<int>, _edits array<array<string>>")
    )
    begins = plans.select("conv_id", "_key", "_ends").groupBy("conv_id").applyInArrow(states, "_key long, _state int")
    chosen = pieces.select("_key", "_turns").join(plans.select("_key", "_edits"), "_key").join(begins, "_key")
    edits = chosen.select(F.explode(F.arrays_zip("_turns", F.col("_edits")[F.col("_state")].alias("_edits"))).alias("_x")).select(
        F.col("_x._turns._at").alias("_at"), F.col("_x._turns.fault").alias("fault"), F.col("_x._edits").alias("_edits")
    )
    whole = placed.drop("_fault", "_hash").join(edits, "_at").repartition("conv_id").sortWithinPartitions("conv_id", "_at")
    return whole.select("conv_id", "turn", "fault", "role", "text", "_edits").mapInArrow(_write, schema)


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spells out edits that are settled, a few turns at a time."""
    writer, now, state = None, None, 0
    for batch in batches:
        writer = writer or _Writer(batch.schema.field(0).type)
        for key, rows in _groups(iter([batch])):
            if key != now:
                writer.close(now, state)
                now, state = key, 0
            for turn, fault, role, text, edits in rows:
                state = writer.add(key, turn, fault, role, text, edits, state)
        yield from writer.full()
    if writer:
        writer.close(now, state)
        yield from writer.full(0)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: conv_id, gaps, blank,
    duplicate, truncated, illegal, cost, audit and repaired_sha256.

    ``gaps`` counts the turn numbers that are missing between the first and the
    last, ``illegal`` the neighbouring turns whose roles may not follow each
    other; ``audit`` has the initial of each edit. The hash is that of the repaired
    ``role:text`` lines. Conversations pass through line by line.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, now, kind = [], None, None
        for batch in batches:
            kind = batch.schema.field(0).type
            for key, rows in _groups(iter([batch])):
                if now is None or key != now.key:
                    out += [now.row()] if now else []
                    now = _Summary(key)
                now.add(rows)
            if len(out) > 1000:
                yield table(out[:], kind)
                out.clear()
        if now:
            yield table([*out, now.row()], kind)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return edits.mapInArrow(
        summed, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    )


class _Summary:
    """Counts of one conversation, whose edits are added in order."""

    def __init__(self, key: object):
        self.key, self.faults, self.illegal, self.cost, self.audit = key, [0] * 4, 0, 0, []
        self.first = self.last = self.before = None
        self.turns, self.text, self.lines = 0, sha256(), 0

    def add(self, rows: list[tuple]) -> None:
        for turn, fault, old_role, edit, role, text in rows:
            self.audit.append(edit)
            self.cost += {"D": DELETE_COST, "I": INSERT_COST, "R": REROLE_COST, "K": 0}[edit]
            if edit != "I":
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST if fault == TRUNCATED and edit != "D" else 0
                self.illegal += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
                self.before = old_role[:1]
                # Turns come in order, so equal numbers are neighbours.
                if turn is not None and turn != self.last:
                    self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
            if edit != "D":
                self.text.update((("\n" if self.lines else "") + f"{role}:{text}").encode())
                self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.key, gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED], self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()
