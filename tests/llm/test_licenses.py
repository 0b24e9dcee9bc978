"""Templates against texts that keep or break their wording."""

import re

import pytest

from spokeflow.llm.license_texts import TEMPLATES, TEXTS
from spokeflow.llm.licenses import Automaton, license_wording, words_of


def filled(template, optional, names):
    """A text made up from a template: optional words kept or left out, any words replaced by names."""
    while "[[" in template:
        template = re.sub(r"\[\[([^\[\]]*)\]\]", r"\1" if optional else " ", template)
    return re.sub(r"<<(\d+)>>", lambda m: " ".join(["Zoë"] * min(names, int(m[1]))), template)


@pytest.mark.parametrize("label", TEMPLATES)
def test_only_mandatory_wording_is_needed(label):
    automaton = Automaton(TEMPLATES[label])
    for optional in (True, False):
        for names in (0, 1, 50):
            words = words_of(filled(TEMPLATES[label], optional, names))
            assert [(0, len(words))] == [p for p in automaton.places(words) if p[1] - p[0] >= len(automaton.mandatory)]
            assert list(automaton.places([b"x", *words, b"y"]))
    words = words_of(filled(TEMPLATES[label], False, 0))
    for place in range(len(words)):
        changed = [*words[:place], b"otherwise-no-word", *words[place + 1:]]
        found = list(automaton.places(changed))
        assert not found, (place, words[place])


def test_labels_and_score(spark):
    full = {label: f"Copyright 2020 Zoë\n\n{filled(text, True, 2)}" for label, text in TEXTS.items()}
    rows = [(i, text) for i, text in enumerate(full.values())]
    rows += [(100, full["mit"].replace("sublicense", "sell")), (101, None), (102, "plain words"), (103, "The MIT License " * 3)]
    found = {r.doc_id: r for r in license_wording(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, label in enumerate(full):
        assert label in found[i].labels.split(",") and 0.9 < found[i].score <= 1
    assert found[100].labels == "mit-grant" and 0 < found[100].score < 0.5
    assert [(found[i].labels, found[i].score) for i in (101, 102, 103)] == [("", 0.0), ("", 0.0), ("mit", 2 / 3)]
