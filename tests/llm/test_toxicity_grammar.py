"""The grammar's readings of sentences made up for the tests, and its composition against its parts."""

from __future__ import annotations

import itertools

import pyarrow as pa
import pytest

from tickmeter.llm import toxicity
from tickmeter.llm.transducers import compose, transducer

STEMS = dict.fromkeys(toxicity.INSULTS, 5.0)


def _outputs(machine, letters):
    """All that a transducer can write for ``letters``, by following every path."""
    paths = {(machine.start, "")}
    for letter in letters:
        paths = {(to, out + written) for state, out in paths for to, written in machine.arcs.get((state, letter), ())}
    return {out for state, out in paths if state in machine.final}


def test_composed_machine_equals_its_parts_in_turn():
    for letters in itertools.chain.from_iterable(itertools.product("itynrqw", repeat=n) for n in range(5)):
        outputs = {"".join(letters)}
        for part in toxicity.TRANSDUCERS.values():
            outputs = set().union(*(_outputs(part, text) for text in outputs))
        assert outputs and _outputs(toxicity.MACHINE, letters) == outputs


def test_cheapest_path_is_the_mildest_reading():
    for letters in itertools.product("ityrqw", repeat=5):
        costs = [sum(toxicity.SEVERITY.get(c, 0) for c in out) for out in _outputs(toxicity.MACHINE, letters)]
        written = toxicity.cheapest(toxicity.MACHINE, "".join(letters), toxicity.SEVERITY)
        assert sum(toxicity.SEVERITY.get(c, 0) for c in written) == min(costs)


def test_composition_of_small_machines():
    swap, block = transducer("ab", "0", "0", "0 a 0 b, 0 b 0 a"), transducer("ab", "0", "01", "0 b 1 b, 1 b")
    assert _outputs(compose(swap, block), "ab") == {"ba"}
    assert _outputs(compose(swap, block), "aa") == set()


@pytest.mark.parametrize(("sentence", "reading"), [
    ("what an idiot", "I"), ("you idiot", "A"), ("idiots like you", "A"), ("you are not an idiot", "N"),
    ("she said: you idiot", "R"), ('"you idiot!" she said', "R"), ('"you idiot" is rude', "A"), ("i will kill you", "T"),
    ("he is killing you", "T"), ("i will not kill you", "M"), ("i don’t hurt you", "M"), ("he said i will kill you", "P"),
    ("this will kill the process", ""), ("a stable skill for you", ""), ("", ""), ("你好", ""),
])
def test_sentences_are_read_as_meant(sentence, reading):
    weights = toxicity.read_sentence(sentence, STEMS, 10)
    assert "".join(letter for letter, w in zip(toxicity.READINGS, weights) if w) == reading


def test_sentences_are_found_in_whole_texts():
    texts = pa.array([None, "", 'A word. "You idiot!" she said. Fine', "You there. What an idiot; you", "x " * 300_000 + "you idiot", "idiot " * 50_000])
    found = toxicity.text_features(texts, STEMS)
    read = ["".join(letter for letter, w in zip(toxicity.READINGS, row) if w) for row in found]
    assert read == ["", "", "R", "I", "A", "I"]
