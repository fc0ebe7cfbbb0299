"""Token alignment against the tokenizers' own libraries, on texts made up here."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from spreadlens.llm import alignment

TEXTS = [None, "", " ", "a plain sentence, twice.", "a plain sentence, twice.", "mark ▁ of a space", "<|endoftext|> <s> as text",
         "  two  spaces\n\n\ttab", "Déjà vu — 漢字かな 🙂\x00", "isn't it 12345678?", "long " * 3000, "x" * 700, "unbelievableness of thethethe"]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def groups(text: str, left: Tokenizer, right: sentencepiece.SentencePieceProcessor) -> list[tuple[list, list]]:
    """Ids of both sides between the places where both end; none where a side loses bytes."""
    if not text:
        return []
    spelled = alignment.byte_of_character()
    a = [(i, bytes(spelled[c] for c in left.id_to_token(i))) for i in left.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode())
         for i in right.encode(text)]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return []
    ends = [list(accumulate(len(t) for _, t in side)) for side in (a, b)]
    found, before = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        found.append(tuple([i for (i, _), e in zip(side, own) if before < e <= end] for side, own in zip((a, b), ends)))
        before = end
    return found


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    left = Tokenizer.from_file(file("byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    split = [groups(t, left, right) for t in TEXTS]
    times = Counter((a[-1], b[-1]) for own in split for a, b in own)
    most = {b: max(n for (_, other), n in times.items() if other == b) for _, b in times}
    rows = []
    for i, own in enumerate(split):
        links = [(a[-1], b[-1]) for a, b in own]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        rows.append((i, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
                     sum(times[x] == most[x[1]] for x in links), sum(times[x] for x in links),
                     hashlib.sha256(written.encode()).hexdigest() if own else ""))
    return rows


def aligned(documents) -> list[tuple]:
    return [tuple(r) for r in alignment.align_tokenizers(documents, "n_a", "text", file("byte_bpe_50k.json"), file("piece_bpe_32k.model")).collect()]


def test_groups_and_links_equal_those_of_the_libraries(spark, expected):
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "n_a long, text string, links string")
    assert sorted(aligned(documents.repartition(3))) == expected
    assert [row[1] for row in expected][:3] == [0, 0, 2] and expected[5][1:] == (0, 0, 0, 0, 0, 0, "")


def test_no_documents_and_documents_without_ids(spark):
    assert aligned(spark.createDataFrame([], "n_a long, text string")) == []
    rows = aligned(spark.createDataFrame([(None, "one text"), (None, "one text"), (1, None)], "n_a long, text string"))
    assert sorted(r[1:4] for r in rows) == [(0, 0, 0), (2, 2, 2), (2, 2, 2)]
    assert max(r[6] for r in rows) == 4
