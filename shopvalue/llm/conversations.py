"""Repair conversations whose turns are missing, repeated, broken off or out of order.

A sound conversation has an optional system turn first and then user and
assistant in turn, the assistant last.  :func:`repair` finds the cheapest edits
that bring a conversation into this form (:mod:`~shopvalue.llm.edit_paths`) and
returns them as rows; those not deleted are the repaired conversation.

Conversations are sorted by Spark and read as a stream, so one that holds much
of the table is never held in memory.  Repeated turns are found by counting
them across the cluster first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.edit_paths import DELETE, INSERT, Edit, RoleRepair
from shopvalue.session import ship_package

_SPACE = " \t\n\x0b\x0c\r"
_ENDS = (".", "!", "?")
_LEGAL = {"su", "ua", "au"}
_BATCH_ROWS, _BATCH_TEXT = 4096, 4 << 20


def _numbered_repeats(turns: DataFrame) -> DataFrame:
    """Add ``_repeat``: whether an earlier turn of the conversation has this role and text.

    Of equal rows with equal turns none is marked; they stand side by side once sorted.
    """
    turns = turns.withColumn("_same", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    order = F.struct(F.col("turn").isNotNull().alias("given"), F.col("turn").alias("turn"))
    first = turns.groupBy("conv_id", "_same").agg(F.min(order).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    first = first.select(F.col("conv_id").alias("_conv"), F.col("_same").alias("_key"), "_first")
    joined = turns.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_same") == F.col("_key")), "left")
    return joined.select("conv_id", "turn", "role", "text", F.coalesce(order > F.col("_first"), F.lit(False)).alias("_repeat"))


def _fault(text: str, repeated: bool) -> str | None:
    shown = text.rstrip(_SPACE)
    if not shown:
        return "blank"
    if repeated:
        return "duplicate"
    return None if shown.endswith(_ENDS) else "truncated"


class _Log:
    """Collects edits as rows and cuts them into Arrow batches."""

    def __init__(self, conv_type: pa.DataType):
        self.schema = pa.schema(
            [("conv_id", conv_type), ("position", pa.int64()), ("edit", pa.string()), ("cost", pa.int32()), ("fault", pa.string()),
             ("turn", pa.int64()), ("given_role", pa.string()), ("role", pa.string()), ("text", pa.string())]
        )
        self.rows, self.size = [], 0

    def take(self, conv: object, position: int, edits: Iterator[Edit]) -> int:
        for edit in edits:
            turn, given, text, fault = edit.row or (None, None, "", None)
            role = None if edit.letter == DELETE else edit.role
            self.rows.append((conv, position, edit.letter, edit.paid, fault, turn, given, role, text))
            self.size += len(text)
            position += 1
        return position

    def batches(self, all_: bool = False) -> Iterator[pa.RecordBatch]:
        if self.rows and (all_ or len(self.rows) >= _BATCH_ROWS or self.size >= _BATCH_TEXT):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*self.rows), self.schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)
            self.rows, self.size = [], 0


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    log = repair = conv = before = None
    position = 0
    for batch in batches:
        log = log or _Log(batch.schema.field("conv_id").type)
        for now, turn, role, text, repeated in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or now != conv:
                if repair:
                    log.take(conv, position, repair.end())
                repair, conv, before, position = RoleRepair(), now, None, 0
            fault = _fault(text, repeated or (turn, role, text) == before)
            before = (turn, role, text)
            decided = repair.add((turn, role, text, fault), role, fault in ("blank", "duplicate"), fault == "truncated")
            position = log.take(conv, position, decided)
            yield from log.batches()
    if repair:
        log.take(conv, position, repair.end())
        yield from log.batches(all_=True)


def repair(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row each, in order within its partition.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  Turns are sorted by number, those without one first, and turns of
    equal number by role and text.  A null role or text counts as one space,
    and rows without ``conv_id`` form one conversation.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (an empty
    turn inserted) and ``cost`` its price; ``fault`` is the first that holds of
    blank, duplicate and truncated, else null.  Blank and duplicate turns are always deleted.
    ``role`` is the new role, null if deleted, and ``given_role`` the one
    before.  Inserted rows have no ``turn`` and no ``given_role``.
    """
    ship_package(conversations.sparkSession)
    text = {name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")}
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *text.values())
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    dealt = _numbered_repeats(turns).repartition("conv_id").sortWithinPartitions(*order)
    schema = (
        f"conv_id {dict(turns.dtypes)['conv_id']}, position long, edit string, cost int, fault string, turn long, "
        "given_role string, role string, text string"
    )
    return dealt.mapInArrow(_edits, schema)


class _Summary:
    """What :func:`summaries` tells about one conversation, added up row by row."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.initial = None
        self.letters: list[str] = []
        self.repaired, self.begun = hashlib.sha256(), False

    def add(self, edit: str, cost: int, fault: str | None, turn: int | None, given: str | None, role: str | None, text: str) -> None:
        self.letters.append(edit)
        self.cost += cost
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if self.initial is not None and self.initial + given[:1] not in _LEGAL:
                self.illegal += 1
            self.initial = given[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.repaired.update(("\n" * self.begun + f"{role}:{text}").encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.repaired.hexdigest()


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    summary, conv = None, None
    for batch in batches:
        types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
        done = []
        ids, _, *columns = (column.to_pylist() for column in batch.columns)
        for now, *row in zip(ids, *columns):
            if summary is None or now != conv:
                if summary:
                    done.append((conv, *summary.row()))
                summary, conv = _Summary(), now
            summary.add(*row)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
    if summary:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((conv, *summary.row()), types)], names)


def summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation about the edits that :func:`repair` returned.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` the faulty turns; ``illegal``
    the neighbouring turns whose roles may not follow each other; ``cost`` and
    ``audit`` give the price of all edits and their letters, and
    ``repaired_sha256`` the digest of the repaired ``role:text`` lines.  The
    edits must be in the order in which :func:`repair` gives them.
    """
    conv_type = dict(edits.dtypes)["conv_id"]
    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return edits.mapInArrow(_summarise, f"conv_id {conv_type}, {counts}, audit string, repaired_sha256 string")
