"""Token alignment against comparing all tokens of a text with each other."""

import os

import pytest

from spokeflow.llm.token_alignment import (
    BYTE_LEVEL_FILE, PIECE_FILE, alignment_quality, byte_level_encoder, piece_encoder, token_alignment_job, token_alignments,
)

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ODD = [
    " leading", "  two  spaces  ", "line\n\n breaks\t\ttabs \r\n", "<|endoftext|> <s> </s> <unk> <0x41>", "mark ▁ itself ▁▁", "x" * 700,
    "中文没有空格的句子，日本語も。", "emoji 👩‍👩‍👧 é ﬁ Ａ", "\x00 \x1f", " ", "  wide", "don't I'LL 12345678 3.14159",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)]


@pytest.fixture(scope="module")
def encoders(paths):
    return [make(open(path, "rb").read()) for make, path in zip((byte_level_encoder, piece_encoder), paths)]


def test_long_texts(spark, paths, encoders):
    rows = [(1, "abc déf " * 40_000), (2, "ab" * 100_000), (2, "ab" * 100_000), (None, None)]
    found = alignment_quality(token_alignments(spark.createDataFrame(rows, "key bigint, body string"), *paths, "key", "body"), "key").collect()
    sizes = {r.key: (r.n_a, r.n_b) for r in found}
    assert len(found) == 4 and sizes[None] == (0, 0)
    assert all(sizes[key] == tuple(len(e.encode([text])[0]) for e in encoders) for key, text in rows[:2])
    assert all(r.n_links >= max(r.n_a, r.n_b) and r.n_best <= r.n_links <= r.count_sum for r in found)
