"""Removal of repeated strings against a count of all windows, on texts made up here."""

import random
from collections import Counter

import pytest

from spreadlens.llm import repeats


def made_up_texts() -> list:
    chance = random.Random(3)
    noise = lambda size: "".join(chance.choices("abcdefgh é漢", k=size))
    base = noise(3000)
    return [None, "", noise(399), base, base[:900] + "X" + base[901:], noise(500) + base[100:480] + noise(300),
            noise(500) + base[200:700] + noise(300), "a" * 1500, "ab" * 900 + noise(100), noise(10) * 100,
            base[1000:1600] + noise(200) + base[1000:1600], "\0" * 500 + noise(100), noise(50) + "\0" * 450,
            *(noise(chance.randint(0, 600)) + base[500:500 + chance.randint(300, 900)] + noise(chance.randint(0, 600)) for _ in range(60))]


def by_counting(texts: list) -> list[tuple[bytes, list[tuple[int, int]]]]:
    encoded = [(t or "").encode() for t in texts]
    times = Counter(e[i:i + 400] for e in encoded for i in range(len(e) - 399))
    out = []
    for text in encoded:
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if times[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        edges = [i for i in range(len(text) + 1) if (i > 0 and gone[i - 1]) != (i < len(text) and gone[i])]
        out.append((bytes(x for x, g in zip(text, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def order(row: tuple) -> tuple:
    return (row[0] is not None, row[0] or 0, *row[1:])


@pytest.mark.parametrize("most_pieces", [repeats.MOST_PIECES, 3])
def test_removes_what_counting_finds(spark, most_pieces):
    """Also with shared ids, missing ids and equal rows, and when nearly all anchors are compared window by window."""
    texts = made_up_texts()
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[9]), (None, texts[6]), (7, texts[5] + "."), (8, None)]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in rows], "key long, text string, spans string")
    found = repeats.remove_repeats(documents, "key", "text", most_pieces).collect()
    expected = [(i, *own) for (i, _), own in zip(rows, by_counting([t for _, t in rows]))]
    assert sorted(((r.row.key, bytes(r.kept), [tuple(s) for s in r.removed]) for r in found), key=order) == sorted(expected, key=order)


def test_long_texts_are_cut_into_blocks_without_losing_windows(monkeypatch):
    """A repeat that lies across the edge of a block is found in both halves."""
    text = made_up_texts()[3].encode()
    monkeypatch.setattr(repeats, "BLOCK", 700)
    repeats.powers.cache_clear()
    starts = [s for _, first, last, *_ in repeats.pieces([b"short", text, text[:401]]) for a, b in zip(first, last) for s in range(a, b + 1)]
    repeats.powers.cache_clear()
    assert sorted(starts) == sorted([*range(len(text) - 399), 0, 1])


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "id long, text string"), "id", "text").collect() == []
