"""Repairing the turn order of damaged conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
turn and an assistant turn. Each turn is kept, given the other role or deleted, and empty
turns may be inserted anywhere; every edit has a cost. A Viterbi search over the four
places in that pattern finds the cheapest edits. Of equally cheap ones the least in letter
order wins (``D`` delete, ``I`` insert, ``K`` keep, ``R`` new role).

The best way into each place is a branch of a tree of edits that point back to the edit
before them. Edits count what points at them, so dead branches go at once, and as soon as
all living branches share an edit, everything up to it is final and is passed on. Memory
thus holds the undecided end of one conversation, which is short unless two ways through
it cost the same for long. Ties compare the whole undecided ends. A place is given up once
another can do all that it can for less.

Faults of a turn, the first that holds:

- ``blank``: nothing but ASCII white space; it has to be deleted.
- ``duplicate``: its role and text occurred earlier in the conversation; it has to be deleted.
- ``truncated``: the last character that is not white space is none of ``.!?``.

Defined results: a null role or text is empty. Turns stand in order of their number, null
first; those with one number in order of role and text. A null ``conv_id`` names a
conversation of its own. All turns of a conversation pass through one task, row by row.
The empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.common import WORD_PATTERN

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: Pairs of neighbouring roles, by first letter, that a conversation may hold.
LEGAL_PAIRS = ("su", "ua", "au")

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added when a truncated turn stays.
TRUNCATED_COST = 3

# Places in the pattern: nothing yet, after the system turn, after a question, after an answer.
START, OPENED, ASKED, ANSWERED = range(4)
NEXT_PLACE = (ASKED, ASKED, ANSWERED, ASKED)
NEXT_ROLE = ("user", "user", "assistant", "user")
#: What it costs at most to end as well from the second place as from the first.
DETOURS = {
    START: {OPENED: 6, ASKED: 7, ANSWERED: 4},
    OPENED: {START: 0, ASKED: 3, ANSWERED: 0},
    ASKED: {START: 3, OPENED: 3, ANSWERED: 3},
    ANSWERED: {START: 0, OPENED: 6, ASKED: 3},
}

#: Rows passed on together.
BATCH_ROWS = 5_000


class _Edit:
    """An edit, the one before it, and how many edits and places point at it."""

    __slots__ = ("before", "letter", "role", "row", "cost", "held")

    def __init__(self, before: _Edit | None, letter: str, role: str | None, row: tuple | None, cost: int):
        self.before, self.letter, self.role, self.row, self.cost, self.held = before, letter, role, row, cost, 0
        if before is not None:
            before.held += 1


class EditSearch:
    """Cheapest edits of one conversation, fed turn by turn.

    ``places`` holds the best way into each place: its cost, its undecided letters and its
    last edit. The letters are compared as a whole without being read again: up to the last
    turn taken in they are a rank among the living branches, followed by those inserted
    since. No branch's letters up to that turn begin another's, so the ranks stay valid.
    """

    def __init__(self) -> None:
        self.final = _Edit(None, "", None, None, 0)
        self.final.held = 1
        self.places: dict[int, tuple[int, tuple[int, str], _Edit]] = {START: (0, (0, ""), self.final)}
        self._insert()

    def _release(self, edit: _Edit | None) -> None:
        while edit is not None:
            edit.held -= 1
            if edit.held:
                return
            edit = edit.before

    def _insert(self) -> None:
        """Reach places by an empty turn where that is cheaper, or as cheap and first in letter order."""
        for target, sources in ((ASKED, (START, OPENED, ANSWERED)), (ANSWERED, (ASKED,))):
            for source in sources:
                if source not in self.places:
                    continue
                total, (rank, tail), tip = self.places[source]
                way = (total + COSTS[INSERT], (rank, tail + INSERT))
                known = self.places.get(target)
                if known is None or way < known[:2]:
                    edit = _Edit(tip, INSERT, NEXT_ROLE[source], None, COSTS[INSERT])
                    edit.held = 1
                    self.places[target] = (*way, edit)
                    if known is not None:
                        self._release(known[2])

    def add(self, initial: str, fault: str | None, row: tuple) -> None:
        """Take in the next turn, whose role starts with ``initial``."""
        stays = fault != BLANK and fault != DUPLICATE
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        found: dict[int, tuple] = {}
        for place, (total, (rank, tail), tip) in self.places.items():
            ways = [(place, DELETE, None, COSTS[DELETE])]
            if stays:
                role = NEXT_ROLE[place]
                letter = KEEP if initial == role[0] else REROLE
                ways.append((NEXT_PLACE[place], letter, role, COSTS[letter] + extra))
                if place == START and initial == "s":
                    ways.append((OPENED, KEEP, None, extra))
            for target, letter, role, cost in ways:
                way = (total + cost, (rank, tail + letter))
                if target not in found or way < found[target][:2]:
                    found[target] = (*way, tip, letter, role, cost)
        ranks = {letters: rank for rank, letters in enumerate(sorted({way[1] for way in found.values()}))}
        before = [tip for _, _, tip in self.places.values()]
        self.places = {}
        for place, (total, letters, tip, letter, role, cost) in found.items():
            edit = _Edit(tip, letter, role, row, cost)
            edit.held = 1
            self.places[place] = (total, (ranks[letters], ""), edit)
        for tip in before:
            self._release(tip)
        self._insert()
        for place in list(self.places):
            total = self.places[place][0]
            if any(total > way[0] + DETOURS[place][other] for other, way in self.places.items() if other != place):
                self._release(self.places.pop(place)[2])

    def _decided(self, tip: _Edit) -> Iterator[_Edit]:
        """The edits after the last final one on the way to ``tip``, as long as all branches share them."""
        path = []
        while tip is not self.final:
            path.append(tip)
            tip = tip.before
        while path and self.final.held == 1:
            self.final = path.pop()
            self.final.before = None
            yield self.final

    def settled(self) -> Iterator[_Edit]:
        """Edits that have become final since the last call."""
        if self.final.held == 1:
            yield from self._decided(next(iter(self.places.values()))[2])

    def finish(self) -> Iterator[_Edit]:
        """All edits left, the conversation being over."""
        chosen = min((place for place in (START, ANSWERED) if place in self.places), key=lambda place: self.places[place][:2])
        for place in [place for place in self.places if place != chosen]:
            self._release(self.places.pop(place)[2])
        yield from self._decided(self.places[chosen][2])


_EDIT_COLUMNS = {
    "step": pa.int64(),
    "edit": pa.string(),
    "role": pa.string(),
    "text": pa.string(),
    "turn": pa.int64(),
    "fault": pa.string(),
    "new_turn": pa.bool_(),
    "illegal": pa.bool_(),
    "cost": pa.int64(),
}


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of the conversations in ``batches``, whose rows stand in conversation order."""
    out: list[tuple] = []
    search, current, step = None, None, 0

    def pass_on(edits: Iterator[_Edit]) -> None:
        nonlocal step
        for edit in edits:
            role, text, *marks = edit.row or (edit.role, "", None, None, False, False)
            if edit.letter == REROLE:
                role = edit.role
            out.append((current, step, edit.letter, role, text, *marks, edit.cost))
            edit.row = None
            step += 1

    def batch(id_type: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*out), (id_type, *_EDIT_COLUMNS.values()))]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, ["conv_id", *_EDIT_COLUMNS])

    for rows in batches:
        for conv_id, role, text, turn, fault in zip(*[column.to_pylist() for column in rows.columns]):
            if search is None or conv_id != current:
                if search is not None:
                    pass_on(search.finish())
                search, current, step, last_turn, last_role = EditSearch(), conv_id, 0, None, None
            illegal = last_role is not None and last_role[:1] + role[:1] not in LEGAL_PAIRS
            search.add(role[:1], fault, (role, text, turn, fault, turn != last_turn, illegal))
            last_turn, last_role = turn, role
            pass_on(search.settled())
            if len(out) >= BATCH_ROWS:
                yield batch(rows.schema.field(0).type)
    if search is not None:
        pass_on(search.finish())
    if out:
        yield batch(rows.schema.field(0).type)


def conversation_edits(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns`` (``conv_id, turn, role, text``).

    Columns: ``conv_id``, ``step`` (from 0), ``edit``, ``role`` and ``text`` after the edit,
    ``turn`` (null: inserted), ``fault``, ``new_turn`` (the first turn with its number),
    ``illegal`` (the role may not follow the one before) and ``cost``. Those not deleted
    are the repaired conversation.
    """
    given = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    ).repartition("conv_id")
    in_order = F.col("turn").asc_nulls_first()
    # The turns already lie together by conversation: no window or sort shuffles them again.
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(in_order)
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    fault = (
        F.when(~F.col("text").rlike(WORD_PATTERN), BLANK)
        .when(F.row_number().over(copies) > 1, DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED)
    )
    marked = given.select("conv_id", "role", "text", "turn", fault.alias("fault")).sortWithinPartitions(
        "conv_id", in_order, "role", "text"
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    declared = (
        f"conv_id {id_type}, step long, edit string, role string, text string, "
        "turn long, fault string, new_turn boolean, illegal boolean, cost long"
    )
    return marked.mapInArrow(_search, declared)


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits' letters, their cost and the repaired text.

    ``gaps`` counts turn numbers missing between the first and the last. ``repaired`` holds
    a line ``role:text`` for each turn that stays or was added.
    """
    steps = F.sort_array(F.collect_list(F.struct("step", "edit", "role", "text")))
    stays = F.filter("steps", lambda s: s["edit"] != DELETE)
    return edits.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)],
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        steps.alias("steps"),
    ).select(
        "conv_id",
        "gaps",
        BLANK,
        DUPLICATE,
        TRUNCATED,
        "illegal",
        "cost",
        F.array_join(F.transform("steps", lambda s: s["edit"]), "").alias("audit"),
        F.array_join(F.transform(stays, lambda s: F.concat(s["role"], F.lit(":"), s["text"])), "\n").alias("repaired"),
    )
