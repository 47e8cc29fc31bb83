"""Small finite-state transducers over letters: composing them, and running one along its cheapest path."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class Transducer(NamedTuple):
    """Reads one letter and writes one at each step, from state ``start`` to one in ``final``.

    ``arcs`` maps (state, letter read) to the possible (next state, letter
    written).  Without an arc a path ends; with several it splits.
    """

    start: object
    final: frozenset
    arcs: Mapping[tuple, tuple]


def transducer(letters: str, start: str, final: str, arcs: str) -> Transducer:
    """A transducer from a text of arcs ``state letter next written``, comma-separated.

    States are single characters.  Letters for which a state has no arc are copied and
    leave the state as it is; ``state letter`` alone forbids the letter there.
    """
    table: dict[tuple, tuple] = {}
    for state, letter, *rest in (arc.split() for arc in arcs.split(",")):
        table[state, letter] = table.get((state, letter), ()) + ((tuple(rest),) if rest else ())
    states = {start, *(s for s, _ in table), *(to for steps in table.values() for to, _ in steps)}
    return Transducer(start, frozenset(final), {(s, c): table.get((s, c), ((s, c),)) for s in states for c in letters})


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that does what ``second`` makes of the output of ``first``."""
    letters = {letter for _, letter in first.arcs}
    start = (first.start, second.start)
    arcs: dict[tuple, tuple] = {}
    found, todo = {start}, [start]
    while todo:
        a, b = state = todo.pop()
        for letter in letters:
            steps = tuple(((to_a, to_b), written) for to_a, between in first.arcs.get((a, letter), ())
                          for to_b, written in second.arcs.get((b, between), ()))
            arcs[state, letter] = steps
            new = {to for to, _ in steps} - found
            found |= new
            todo += new
    return Transducer(start, frozenset(s for s in found if s[0] in first.final and s[1] in second.final), arcs)


def cheapest(machine: Transducer, letters: str, costs: Mapping[str, float]) -> str | None:
    """What the machine writes along its cheapest accepted path, or None if it accepts none; other letters cost nothing."""
    reached = {machine.start: 0.0}
    steps = []
    for letter in letters:
        best: dict = {}
        for state, cost in reached.items():
            for to, written in machine.arcs.get((state, letter), ()):
                total = cost + costs.get(written, 0.0)
                if to not in best or total < best[to][0]:
                    best[to] = (total, state, written)
        steps.append(best)
        reached = {to: found[0] for to, found in best.items()}
    ends = [s for s in reached if s in machine.final]
    if not ends:
        return None
    state, out = min(ends, key=reached.get), []
    for best in reversed(steps):
        _, state, written = best[state]
        out.append(written)
    return "".join(reversed(out))
