"""Repair of conversation structure by iterative-deepening A*.

A sound conversation has an optional system turn and then user and assistant turns in alternation, ending with the
assistant.  Damaged ones are mended by the cheapest edits: keep a turn (0), give it the role user or assistant (2),
delete it (3) or insert an empty turn (2).  Blank turns and repeats must go; a turn that breaks off in mid-sentence may
stay for 1.

The search is depth-first in the order of the edits' initials under a rising cost bound, so the first accepting path is
the cheapest repair and, among equally cheap ones, the first in ASCII order.  A table keeps for every state the cost
that is known not to suffice from there.  Long conversations are searched from their end in short stretches, whose
proven costs guide the searches before them, so the work grows with the number of turns and not with its square.

Turns are sorted by conversation twice: once to find the edits, which are a letter a turn, and once to read the texts
behind them as a stream.  No task holds the texts of a conversation, only some dozen bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
LEGAL_PAIRS = {"su", "ua", "au"}
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: What has been written so far: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The least cost that completes a conversation after its last turn, by what has been written.
COMPLETION = [0, 2 * INSERT_COST, INSERT_COST, 0]
#: Turns in a stretch that is searched before the ones ahead of it.
STRETCH = 32
#: Role initials of turns in the search: any other initial is "x"; capitals are truncated turns, "d" must be deleted.
TURNS = "suaxSUAXd"


def _moves() -> dict[tuple[str, int], list[tuple[str, int, int, int]]]:
    """Edits by turn and state, in ASCII order: initial, cost, turns consumed, next state."""
    moves = {}
    for state in range(4):
        wanted, after = ("a", ASSISTANT) if state == USER else ("u", USER)
        insert = (INSERT, INSERT_COST, 0, after)
        moves["", state] = [insert]
        for turn in TURNS:
            edits = moves[turn, state] = [(DELETE, DELETE_COST, 1, state), insert]
            if turn == "d":
                continue
            extra = TRUNCATED_COST if turn.isupper() else 0
            if turn.lower() == wanted:
                edits.append((KEEP, extra, 1, after))
                continue
            if turn.lower() == "s" and state == START:
                edits.append((KEEP, extra, 1, SYSTEM))
            edits.append((REROLE, REROLE_COST + extra, 1, after))
    return moves


MOVES = _moves()


class Search:
    """Iterative deepening over the states (turns read, what has been written) of one conversation."""

    def __init__(self, turns: str):
        self.turns = turns
        #: The least cost from each state to the end, as far as proven.
        self.least = [COMPLETION] * (len(turns) + 1)

    def estimate(self, start: int, proven: int) -> None:
        """Least costs of the turns before ``proven``: what their faults cost at least, then the cheapest way on."""
        least = min(self.least[proven])
        for at in range(proven - 1, start - 1, -1):
            turn = self.turns[at]
            least += DELETE_COST if turn == "d" else TRUNCATED_COST if turn.isupper() else 0
            self.least[at] = [least] * 4

    def path(self, at: int, state: int, bound: int, proven: int | None = None) -> list[str] | None:
        """The first path within ``bound`` to the end, or to the turn ``proven``, whose least costs are exact."""
        end, least = len(self.turns), self.least
        steps, edits = [[at, state, bound, 0]], []
        while steps:
            at, state, left, tried = steps[-1]
            if at == proven or (at == end and state in (START, ASSISTANT)):
                return edits
            moves = MOVES[self.turns[at : at + 1], state]
            for number in range(tried, len(moves)):
                initial, cost, consumed, after = moves[number]
                if cost + least[at + consumed][after] <= left:
                    steps[-1][3] = number + 1
                    steps.append([at + consumed, after, left - cost, 0])
                    edits.append(initial)
                    break
            else:
                least[at][state] = max(least[at][state], left + 1)
                steps.pop()
                if edits:
                    edits.pop()
        return None

    def deepen(self, at: int, state: int, proven: int | None = None) -> list[str]:
        """The first path under the lowest cost bound that has one."""
        while (found := self.path(at, state, self.least[at][state], proven)) is None:
            pass  # the failed search has raised the least cost of the state
        return found

    def repair(self) -> tuple[int, str]:
        """The least cost of all and the initials of its edits."""
        proven = len(self.turns)
        for at in range(proven - STRETCH, 0, -STRETCH):
            self.estimate(at, proven)
            for state in range(4):
                self.deepen(at, state, proven)
            proven = at
        self.estimate(0, proven)
        edits = "".join(self.deepen(0, START))
        return self.least[0][START], edits


@lru_cache(maxsize=100_000)
def _short_repair(turns: str) -> tuple[int, str]:
    return Search(turns).repair()


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits for turns given by their letters in ``TURNS``; short conversations are looked up again."""
    return _short_repair(turns) if len(turns) <= STRETCH else Search(turns).repair()


class Findings:
    """Faults of one conversation, gathered turn by turn."""

    def __init__(self) -> None:
        self.turns: list[str] = []
        self.seen: set[bytes] = set()
        self.numbers: list[int] = []  # the first, last and latest distinct turn number, and how many there are
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: str | None = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            if not self.numbers:
                self.numbers = [turn, turn, 1]
            elif turn != self.numbers[1]:
                self.numbers[1:] = [turn, self.numbers[2] + 1]
        initial = role[:1]
        if self.before is not None and self.before + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.before = initial
        letter = initial if initial and initial in "sua" else "x"
        content = text.rstrip(WHITE_SPACE)
        seen = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if not content:
            self.blank += 1
            letter = "d"
        elif seen in self.seen:
            self.duplicate += 1
            letter = "d"
        elif content[-1] not in SENTENCE_ENDS:
            self.truncated += 1
            letter = letter.upper()
        self.seen.add(seen)
        self.turns.append(letter)

    def row(self) -> dict:
        cost, audit = cheapest_repair("".join(self.turns))
        gaps = self.numbers[1] - self.numbers[0] + 1 - self.numbers[2] if self.numbers else 0
        return {"gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated,
                "illegal": self.illegal, "cost": cost, "audit": audit}


FINDINGS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of findings per conversation; its turns arrive one after another."""
    schema, current, findings = None, None, None
    for batch in batches:
        schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type),
                                      *((x.split()[0], pa.int64()) for x in FINDINGS.split(", ")[:-1]),
                                      ("audit", pa.string())])
        done = []
        for conv, turn, role, text, present in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if findings is None or conv != current:
                if findings is not None:
                    done.append({"conv_id": current, **findings.row()})
                current, findings = conv, Findings()
            if present:
                findings.add(turn, role, text)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if findings is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, **findings.row()}], schema)


class Writer:
    """The digest of a repaired conversation, written turn by turn as its edits say."""

    def __init__(self, audit: str):
        self.audit, self.at = audit, 0
        self.digest, self.state = hashlib.sha256(), START

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.state == START else chr(10)}{role}:{text}".encode())
        self.state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]

    @property
    def wanted(self) -> str:
        return "assistant" if self.state == USER else "user"

    def insert(self) -> None:
        """Write the empty turns that come next."""
        while self.audit[self.at : self.at + 1] == INSERT:
            self._write(self.wanted, "")
            self.at += 1

    def add(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != DELETE:
            self._write(role if edit == KEEP else self.wanted, text)

    def hex(self) -> str:
        self.insert()
        return self.digest.hexdigest()


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Findings and digest per conversation; its findings arrive first, then its turns."""
    schema, found, writer = None, None, None
    for batch in batches:
        findings = batch.column("findings")
        schema = schema or pa.schema([batch.schema.field("conv_id"), *findings.type, ("repaired_sha256", pa.string())])
        done = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "findings", "role", "text")), strict=True)
        for conv, finding, role, text in rows:
            if finding is None:
                writer.add(role, text)
                continue
            if writer is not None:
                done.append({**found, "repaired_sha256": writer.hex()})
            found, writer = {"conv_id": conv, **finding}, Writer(finding["audit"])
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if writer is not None:
        yield pa.RecordBatch.from_pylist([{**found, "repaired_sha256": writer.hex()}], schema)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken in the order of ``turn``, missing numbers first; turns with one number by role, then text.  The
    first fault of a turn counts: blank, a repeat of an earlier role and text, or broken off before a ``.``, ``!`` or
    ``?``.  ``gaps`` are missing turn numbers, ``illegal`` neighbours whose roles may not follow each other.  ``audit``
    has the initial of every edit in order (Keep, Rerole, Delete, Insert) and ``cost`` their sum;
    ``repaired_sha256`` is the digest of the repaired conversation as lines ``role:text``.

    A null role or text is read as one space; a null id is a conversation of its own.  Ids that are only in
    ``conversations`` give zeros and the digest of an empty text; an empty table gives an empty result.  Other columns
    are left aside.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")}
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text.values(), F.lit(True).alias("present"))
    listed = rows
    if conversations is not None:
        listed = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("present")).distinct(),
                                  allowMissingColumns=True)
    order = (F.col("turn").asc_nulls_first(), "role", "text")
    findings = listed.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(
        _find, f"conv_id {kind}, {FINDINGS}"
    )
    columns = [c for c in findings.columns if c != "conv_id"]
    both = findings.select("conv_id", F.struct(*columns).alias("findings")).unionByName(
        rows.drop("present"), allowMissingColumns=True
    )
    return both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("findings").isNull(), *order
    ).mapInArrow(_write, f"conv_id {kind}, {FINDINGS}, repaired_sha256 string")
