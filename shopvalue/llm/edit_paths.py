"""The cheapest edits that give a conversation a legal order of roles.

The rows are read once, in order.  For each point that the order of roles can
have reached (nothing kept yet, after the system turn, after a user's turn,
after the assistant's) only the best edits so far are held: the cheapest, and of
equally cheap ones those whose letters come first in the alphabet.  Edits that
begin alike share their beginning as linked nodes.  Each node knows its
ancestors 1, 2, 4, 8... steps back and a rolling hash of all letters up to it,
so two long lists of edits are compared by a binary search for where they part.

Once all held lists share their beginning, no later row can change it, and it is
handed on.  Memory follows the part still undecided, not the conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3  # what a row that breaks off costs unless it is deleted
_PRIME, _BASE = 2**61 - 1, 1_000_003
_EVERY = 64  # rows between looks for a shared beginning
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {"s": ({_NOTHING}, _SYSTEM), "u": ({_NOTHING, _SYSTEM, _ASSISTANT}, _USER), "a": ({_USER}, _ASSISTANT)}


class Edit:
    """One edit, linked to the edits before it."""

    __slots__ = ("parent", "letter", "role", "row", "paid", "cost", "depth", "hash", "ancestors")

    def __init__(self, parent: Edit | None, letter: str = "", role: str = "", row: object = None, paid: int = 0, known: int = 0):
        self.parent, self.letter, self.role, self.row, self.paid = parent, letter, role, row, paid
        self.ancestors: list[Edit] = []
        if parent is None:
            self.cost = self.depth = self.hash = 0
            return
        self.cost, self.depth = parent.cost + paid, parent.depth + 1
        self.hash = (parent.hash * _BASE + ord(letter)) % _PRIME
        at = parent
        while at.depth >= known:
            self.ancestors.append(at)
            if len(at.ancestors) < len(self.ancestors):
                break
            at = at.ancestors[len(self.ancestors) - 1]


def _at_depth(edit: Edit, depth: int) -> Edit:
    while edit.depth > depth:
        edit = edit.ancestors[(edit.depth - depth).bit_length() - 1]
    return edit


def _same(a: Edit, b: Edit) -> bool:
    """Whether two equally long lists have the same letters; stops where they join."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.parent, b.parent
    return True


def _part(a: Edit, b: Edit, alike) -> tuple[Edit, Edit]:
    """The first edits at which two equally long lists differ, judging beginnings by ``alike``."""
    for step in range(max(len(a.ancestors), len(b.ancestors)) - 1, -1, -1):
        if step < min(len(a.ancestors), len(b.ancestors)) and not alike(a.ancestors[step], b.ancestors[step]):
            a, b = a.ancestors[step], b.ancestors[step]
    return a, b


def _earlier(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a`` come before those of ``b`` in the alphabet."""
    depth = min(a.depth, b.depth)
    x, y = _at_depth(a, depth), _at_depth(b, depth)
    if x.hash == y.hash and _same(x, y):
        return a.depth < b.depth
    x, y = _part(x, y, lambda p, q: p.hash == q.hash)
    if x.letter == y.letter or not _same(x.parent, y.parent):  # two different beginnings had one hash
        x, y = _part(_at_depth(a, depth), _at_depth(b, depth), _same)
    return x.letter < y.letter


def _best(edits: list[Edit | None]) -> Edit | None:
    best = None
    for edit in edits:
        if edit and (best is None or edit.cost < best.cost or edit.cost == best.cost and _earlier(edit, best)):
            best = edit
    return best


class RoleRepair:
    """Feed rows with :meth:`add` and take decided edits from it and from :meth:`end`."""

    def __init__(self) -> None:
        self.root = Edit(None)
        self.heads = self._with_inserts([self.root, None, None, None])
        self.rows = 0

    def _edit(self, parent: Edit | None, letter: str, role: str = "", row: object = None, more: int = 0) -> Edit | None:
        return parent and Edit(parent, letter, role, row, COST[letter] + more, self.root.depth)

    def _with_inserts(self, heads: list[Edit | None]) -> list[Edit | None]:
        nothing, system, user, assistant = heads
        user = _best([user, self._edit(_best([nothing, system, assistant]), INSERT, "user")])
        assistant = _best([assistant, self._edit(user, INSERT, "assistant")])
        # what follows a list that no longer pays could follow the assistant's, for one deleted system turn more at most
        if nothing and assistant.cost + COST[DELETE] < nothing.cost:
            nothing = None
        if system and _best([system, assistant]) is assistant:
            system = None
        return [nothing, system, user, assistant]

    def add(self, row: object, role: str, deletable_only: bool, truncated: bool) -> Iterator[Edit]:
        """Take the next row, and return edits that are now decided."""
        heads = [self._edit(head, DELETE, "", row) for head in self.heads]
        if not deletable_only:
            more = TRUNCATED if truncated else 0
            kept = _NEXT.get(role[:1])
            if kept:
                before = _best([self.heads[i] for i in sorted(kept[0])])
                heads[kept[1]] = _best([heads[kept[1]], self._edit(before, KEEP, role, row, more)])
            for initial, name in (("u", "user"), ("a", "assistant")):
                sources, state = _NEXT[initial]
                if role[:1] != initial:
                    before = _best([self.heads[i] for i in sorted(sources)])
                    heads[state] = _best([heads[state], self._edit(before, REROLE, name, row, more)])
        self.heads = self._with_inserts(heads)
        self.rows += 1
        return self._decided() if self.rows % _EVERY == 0 else iter(())

    def _decided(self) -> Iterator[Edit]:
        shared, *others = [head for head in self.heads if head]
        for head in others:
            depth = min(shared.depth, head.depth)
            shared, head = _at_depth(shared, depth), _at_depth(head, depth)
            if shared is not head:
                shared = _part(shared, head, lambda p, q: p is q)[0].parent
        return self._hand_on(shared)

    def _hand_on(self, last: Edit) -> Iterator[Edit]:
        edits = []
        at = last
        while at is not self.root:
            edits.append(at)
            at = at.parent
        self.root, last.parent, last.ancestors = last, None, []
        return reversed(edits)

    def end(self) -> Iterator[Edit]:
        """The remaining edits of the best list that ends legally."""
        return self._hand_on(_best([self.heads[_NOTHING], self.heads[_ASSISTANT]]))
