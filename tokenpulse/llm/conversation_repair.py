"""Conversation structure repair: the cheapest edits that make every conversation well-formed.

A conversation is well-formed if it is empty, or if user and assistant take turns, in pairs, after
at most one system turn. Turns can be kept, given the other role, deleted or inserted, each at a
price. What matters of a turn is its role's initial and its fault, so a conversation is a short
string over nine letters, and conversations share most of it.

Strings are compressed with a grammar (Re-Pair): the most frequent neighbours become a symbol, again
and again, until each string is one symbol. A symbol stands for a matrix that gives, from each state
of the conversation to each other, the cheapest edits of its turns. A rule's matrix is the
min-plus product of those of its two parts, so it is worked out once for all strings that use it.
The edits themselves are a rope: each cell knows in which state its two parts meet. Long
conversations are cut into blocks, whose matrices are chained the same way.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenpulse.functions.joins import bounded_broadcast
from tokenpulse.llm import storage

#: Price of each edit, by its initial.
KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
PRICE = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
#: Price of a truncated turn that is not deleted.
TRUNCATED = 5

#: Turns in one block of a conversation.
BLOCK_TURNS = 4096
#: Turns whose grammar is built at once.
BATCH_TURNS = 1 << 18
#: Matrices that are sent to every task; with more, conversations are shuffled to theirs.
MATRICES = 200_000

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: States: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Edits that end a conversation well from each state.
CLOSING = ("", "II", "I", "")
#: A letter for each kind of turn: the role's initial, upper case if truncated. Others can't stay.
LETTERS = "suaoSUAOx"
_NEVER = 1 << 40

EDITED = "conv_id bigint, edit string, fault string, turn bigint, old_role string, role string, text string"
REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def _letter_edits(letter: str) -> list[list[tuple[int, str]]]:
    """Cost and edits of one turn, from each state to each state."""
    cells = [[(_NEVER, "")] * 4 for _ in range(4)]
    follows = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
    turn_on = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
    for before in range(4):
        state = before
        for inserted in range(3):
            edits = [(DELETE, "D", state)]
            if letter != "x":
                fault = TRUNCATED if letter.isupper() else 0
                edits.append((REROLE + fault, "R", turn_on[state]))
                kept = follows.get(letter.lower(), {}).get(state)
                if kept is not None:
                    edits.append((KEEP + fault, "K", kept))
            for cost, edit, after in edits:
                found = (cost + inserted * INSERT, "I" * inserted + edit)
                cells[before][after] = min(cells[before][after], found)
            state = turn_on[state]
    return cells


class Grammar:
    """A grammar for many strings of turns, with the cheapest edits of each symbol."""

    def __init__(self, strings: list[str]):
        letters = [_letter_edits(x) for x in LETTERS]
        self.cost = np.array([[[c for c, _ in row] for row in x] for x in letters], np.int64)
        # Order of the edits from one state. All edits of the same turns end with a turn's edit, so
        # none is the beginning of another, and order carries over to whole strings.
        self.rank = np.array([[np.unique([e for _, e in row], return_inverse=True)[1] for row in x] for x in letters])
        self.meet = np.zeros_like(self.cost)
        self.parts = [(-1, -1)] * len(LETTERS)
        self.letters = letters
        self.edits = cache(self._edits)
        self.symbols = self._compress(strings)

    def _compress(self, strings: list[str]) -> np.ndarray:
        """Replace pairs of neighbours until each string is one symbol, and return those."""
        code = np.full(128, -1)
        code[[ord(x) for x in LETTERS]] = range(len(LETTERS))
        text = code[np.frombuffer(("\n".join(strings) + "\n").encode(), np.uint8)]
        while True:
            at = np.flatnonzero((text[:-1] >= 0) & (text[1:] >= 0))
            if not len(at):
                return text[text >= 0]
            pair, which, times = np.unique(text[at] << 32 | text[at + 1], return_inverse=True, return_counts=True)
            # Frequent pairs go first: one is replaced where neither neighbour overlapping it is more frequent.
            order = np.empty(len(pair), np.int64)
            order[np.lexsort((pair, times))] = np.arange(1, len(pair) + 1)
            value = np.zeros(len(text) + 1, np.int64)
            value[at] = order[which]
            before, own, after = value[at - 1], value[at], value[at + 1]
            # The same pair over and over ("xxxx") is replaced at every other place.
            begins = np.flatnonzero(before != own)
            odd = (np.arange(len(at)) - begins[np.searchsorted(begins, np.arange(len(at)), "right") - 1]) % 2 == 1
            chosen = (own >= before) & (own >= after) & ~odd
            rules, symbol = np.unique(which[chosen], return_inverse=True)
            self._add(pair[rules] >> 32, pair[rules] & 0xFFFFFFFF)
            text[at[chosen]] = len(self.parts) - len(rules) + symbol
            text = np.delete(text, at[chosen] + 1)

    def _add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add a rule for each pair of symbols, with the product of their matrices."""
        # [rule, from, to, by way of]
        cost = self.cost[left][:, :, None, :] + self.cost[right].transpose(0, 2, 1)[:, None, :, :]
        meet = (cost * 4 + self.rank[left][:, :, None, :]).argmin(3)
        cost = np.minimum(np.take_along_axis(cost, meet[..., None], 3)[..., 0], _NEVER)
        first = np.take_along_axis(self.rank[left], meet, 2)
        second = self.rank[right][np.arange(len(right))[:, None, None], meet, np.arange(4)]
        rank = (first * 4 + second).argsort(2).argsort(2)
        for name, more in (("cost", cost), ("rank", rank), ("meet", meet)):
            setattr(self, name, np.concatenate([getattr(self, name), more]))
        self.parts += zip(left.tolist(), right.tolist(), strict=True)

    def _edits(self, symbol: int, before: int, after: int) -> str:
        """The edits of one cell, read off the rope."""
        left, right = self.parts[symbol]
        if left < 0:
            return self.letters[symbol][before][after][1]
        meet = int(self.meet[symbol, before, after])
        return self.edits(left, before, meet) + self.edits(right, meet, after)


def _evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, order and edits of each string, from each state to each state."""
    held, size = [], 0

    def rows() -> pa.RecordBatch:
        g = Grammar(held)
        cells = [(i, j) for i in range(4) for j in range(4)]
        edits = [[g.edits(s, i, j) if g.cost[s, i, j] < _NEVER else None for i, j in cells] for s in g.symbols.tolist()]
        flat = [pa.array(x[g.symbols].reshape(len(held), 16).tolist(), pa.list_(pa.int64())) for x in (g.cost, g.rank)]
        return pa.RecordBatch.from_arrays([pa.array(held), *flat, pa.array(edits, pa.list_(pa.string()))], ["letters", "cost", "rank", "edits"])

    for batch in batches:
        for string in batch.column("letters").to_pylist():
            held.append(string)
            size += len(string)
            if size >= BATCH_TURNS:
                yield rows()
                held, size = [], 0
    if held:
        yield rows()


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest way through the blocks of each conversation: a cell per block."""
    closing = np.array([INSERT * len(x) for x in CLOSING])
    names = ["conv_id", "part", "number", "letters", "cell", "closing"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.string()]
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            cost, order, ways = np.array([0, _NEVER, _NEVER, _NEVER]), np.arange(4), []
            for block in row["blocks"]:
                step, rank = (np.array(block[k]).reshape(4, 4) for k in ("cost", "rank"))
                total = np.minimum(cost[:, None] + step, _NEVER)
                way = (total * 4 + order[:, None]).argmin(0)
                cost = total[way, np.arange(4)]
                order = (order[way] * 4 + rank[way, np.arange(4)]).argsort().argsort()
                ways.append(way)
            state = int(((cost + closing) * 4 + order).argmin())
            end = CLOSING[state]
            for block, way in zip(reversed(row["blocks"]), reversed(ways), strict=True):
                before = int(way[state])
                out.append((row["conv_id"], block["part"], block["number"], block["letters"], 4 * before + state, end))
                state, end = before, ""
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letters of consecutive turns, in blocks that each belong to one conversation."""
    part, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        ids = batch.column("conv_id").to_numpy()
        letters = "".join(batch.column("letter").to_pylist())
        edges = np.union1d(np.flatnonzero(np.diff(ids)) + 1, np.arange(0, len(ids), BLOCK_TURNS)).astype(int)
        strings = [letters[a:b] for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(ids)], strict=True)]
        numbers = np.arange(number, number + len(edges))
        columns = [pa.array(ids[edges]), pa.array(np.full(len(edges), part)), pa.array(numbers), pa.array(strings, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "number", "letters"])
        number += len(edges)


def _known(turns: DataFrame) -> DataFrame:
    """Turns with an order of their own: by number (nulls first), then by a digest of role and text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    return rows.withColumn("digest", digest)


def turn_letters(turns: DataFrame) -> DataFrame:
    """A letter for each turn (see ``LETTERS``); texts are not carried along."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    rows = _known(turns).select("conv_id", "turn", "digest", last.alias("last"), F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) - 1
    rows = rows.withColumn("earlier", earlier)
    letter = F.when((F.col("last") == "") | (F.col("earlier") > 0), "x").when(F.col("last").isin(".", "!", "?"), F.col("initial"))
    return rows.select("conv_id", "turn", "digest", letter.otherwise(F.upper("initial")).alias("letter"))


def cheapest_edits(letters: DataFrame, folder: str) -> DataFrame:
    """The cheapest edits of each conversation, in blocks of consecutive turns."""
    # A long conversation spreads over tasks, as turns are dealt by range.
    order = ["conv_id", "turn", "digest"]
    dealt = letters.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "letter")
    blocks = storage.stored(dealt.mapInArrow(_cut_blocks, "conv_id bigint, part bigint, number bigint, letters string"), f"{folder}/blocks")
    matrices = blocks.select("letters").distinct().mapInArrow(_evaluate, "letters string, cost array<bigint>, rank array<bigint>, edits array<string>")
    matrices = storage.stored(matrices, f"{folder}/matrices")
    block = F.struct("part", "number", "letters", "cost", "rank")
    chains = blocks.join(bounded_broadcast(matrices.drop("edits"), MATRICES), "letters").groupBy("conv_id").agg(F.sort_array(F.collect_list(block)).alias("blocks"))
    cells = chains.mapInArrow(_choose, "conv_id bigint, part bigint, number bigint, letters string, cell int, closing string")
    edits = matrices.select("letters", F.posexplode("edits").alias("cell", "edits")).where("edits is not null")
    return cells.join(bounded_broadcast(edits), ["letters", "cell"]).select("conv_id", "part", "number", "letters", F.concat("edits", "closing").alias("edits"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit turns in order; each conversation's edits come before its turns."""
    names = [c.split()[0] for c in EDITED.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), *3 * [pa.string()]]
    conv, edits, letters, turn, at, last = None, "", "", 0, 0, ""
    out: list[tuple] = []

    def insert() -> None:
        """Emit the insertions that come next."""
        nonlocal at, last
        while edits[at : at + 1] == "I":
            last = "assistant" if last[:1] == "u" else "user"
            out.append((conv, "I", None, None, None, last, ""))
            at += 1

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[0] != conv:
                insert()
                conv, edits, letters, turn, at, last = row[0], "", "", 0, 0, ""
            if row[1] is not None:
                edits, letters = edits + row[1], letters + row[2]
                continue
            insert()
            edit, letter, (number, role, text) = edits[at], letters[turn], row[3:]
            at, turn = at + 1, turn + 1
            fault = "truncated" if letter.isupper() else None if letter != "x" else "duplicate" if text.strip(WHITE_SPACE) else "blank"
            after = None
            if edit != "D":
                after = last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
            out.append((conv, edit, fault, number, role, after, text))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)
        out.clear()
    insert()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)


def edited_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its fault and the edit that repairs its conversation, and inserted turns.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by ``turn`` (nulls first), ties by a digest. Null roles and texts are empty; turns without
    a ``conv_id`` are left out. ``fault`` is ``blank``, ``duplicate`` (of an earlier role and text),
    ``truncated`` (no full stop, exclamation or question mark ends it) or null. ``edit`` is K(eep),
    R(erole), D(elete) or I(nsert). ``role`` is null for deleted turns, and ``turn`` and
    ``old_role`` are null for inserted ones. Of edits that cost the same, the first in ASCII order are
    taken. A conversation's rows lie in one partition in order; leave out deleted ones to get the
    repaired conversation.
    """
    folder = storage.new_folder(turns.sparkSession, "conversation-repair")
    edits = cheapest_edits(turn_letters(turns), folder)
    rows = edits.unionByName(_known(turns), allowMissingColumns=True)
    # Edits have no digest and come first. Texts pass through a task one by one.
    order = [F.col("conv_id"), F.col("digest").isNotNull(), F.col("part"), F.col("number"), F.col("turn"), F.col("digest")]
    rows = rows.repartition("conv_id").sortWithinPartitions(*order)
    return rows.select("conv_id", "edits", "letters", "turn", "role", "text").mapInArrow(_apply, EDITED)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and digest of each conversation whose edited turns follow each other."""
    names = [c.split()[0] for c in REPORT.split(", ")]
    conv = None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [*7 * [pa.int64()], pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], kind) for k, kind in enumerate(kinds)], names)

    def result() -> tuple:
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return conv, gaps, *(faults[x] for x in ("blank", "duplicate", "truncated")), illegal, cost, "".join(audit), digest.hexdigest()

    for batch in batches:
        done = []
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[0] != conv:
                if conv is not None:
                    done.append(result())
                conv, numbers, faults, before, illegal, cost, audit, digest = row[0], None, Counter(), None, 0, 0, [], hashlib.sha256()
                separator = b""
            _, edit, fault, number, old_role, role, text = row
            faults[fault] += 1
            audit.append(edit)
            cost += PRICE[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if number is not None and (numbers is None or number != numbers[1]):  # turns come in order
                numbers = (numbers[0], number, numbers[2] + 1) if numbers else (number, number, 1)
            if edit != "I":
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
            if role is not None:
                digest.update(separator + f"{role}:{text}".encode())
                separator = b"\n"
        yield rows(done)
    if conv is not None:
        yield rows([result()])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cheapest edits with their cost, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other,
    both before the repair. ``audit`` has the initial of each edit. The digest is of ``role:text`` lines.
    ``conversations`` may name, by ``conv_id``, conversations to report that may have no turns left;
    those have zeros, no edits and the digest of an empty text.
    """
    found = edited_turns(turns).mapInArrow(_report, REPORT)
    if conversations is None:
        return found
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    nothing = {c: 0 for c in counts} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").where("conv_id is not null").distinct().join(found, "conv_id", "left").fillna(nothing)
