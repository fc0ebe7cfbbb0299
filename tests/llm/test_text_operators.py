"""Each text operator against a brute-force version, a round trip or held-out accuracy, on rows made up here."""

import base64
import gzip
import hashlib
import io
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

import corpus_pipeline
from spreadlens.llm import (components, language, lines, mixing, near_duplicates, neighbours, quality, queries,
                            sentencepieces, sharding, token_counts, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, source string, shard string"


def sentence(chance: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(chance.choices(letters, k=chance.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list:
    """Invented texts with nulls, blanks, copies, edited copies, a very long text and odd characters."""
    chance = random.Random(5)
    long = [sentence(chance, 60) for _ in range(12)]
    edited = [" ".join(w if i % 50 else "changed" for i, w in enumerate(t.split(" "))) for t in long[:6]]
    return [None, "", " \t\n", "One", "two words", "a b c d", *long, *edited, long[0], long[0].upper(), sentence(chance, 4000),
            "漢字 かな\r\n\x00 é▁", "aaaa" * 200, "same line\nsame line\n\nother", " ".join(["again and again"] * 30)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_archive_round_trip_in_small_splits(spark, documents, texts, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(warc.archive_records(documents, "doc_id", "source", "text"), path)
    found = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archive(spark, path, split_bytes=100).collect()}
    first = {}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        own = first.setdefault(payload, i)
        assert (found[i].payload_bytes, found[i].record_type) == (len(payload), "response" if own == i else "revisit")
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].refers_to == (None if own == i else f"urn:page:{own}")
        assert found[i].payload == (payload if own == i else None)


def test_an_archive_is_read_once(tmp_path):
    """3,000 records in splits of a megabyte, with a member in between that holds no record."""
    made = [warc.encode_record({"record_id": f"urn:{i}", "target_uri": None, "refers_to": None, "payload_digest": "",
                                "payload_bytes": 3000, "payload": random.Random(i).randbytes(3000)}, "") for i in range(3000)]
    (tmp_path / "a.gz").write_bytes(b"".join([*made[:1500], gzip.compress(b"no record"), b"\x1f\x8b\x08 damaged", *made[1500:]]))
    size, found, read = (tmp_path / "a.gz").stat().st_size, [], 0

    class Counted(io.FileIO):
        def read(self, count):
            nonlocal read
            data = super().read(count)
            read += len(data)
            return data

    with Counted(tmp_path / "a.gz") as file:
        for start in range(0, size, 1 << 20):
            found += [warc.decode_record(r)["record_id"] for r in warc.records_from(file, start, min(start + (1 << 20), size))]
    assert found == [f"urn:{i}" for i in range(3000)] and read < 1.2 * size


def test_archive_of_no_pages(spark, nothing, tmp_path):
    warc.write_archive(warc.archive_records(nothing, "doc_id", "source", "text"), str(tmp_path / "empty"))
    assert warc.read_archive(spark, str(tmp_path / "empty")).count() == 0


def test_archive_keeps_pages_without_an_id(spark, tmp_path):
    """Of one payload a page with an id is the response, or else one of those without."""
    spark.createDataFrame([(1, "u", "a"), (None, "v", "a"), (None, "w", "b"), (None, "w", "b"), (2, "x", "c")],
                          "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    path = str(tmp_path / "archive")
    warc.write_archive(warc.archive_records(spark.read.parquet(str(tmp_path / "pages.parquet")), "page_id", "url", "html"), path)
    found = warc.read_archive(spark, path).collect()
    assert len({r.record_id for r in found}) == 5
    assert sorted(r.payload for r in found if r.payload is not None) == [b"a", b"b", b"c"]
    assert {r.refers_to for r in found} - {None} <= {r.record_id for r in found if r.payload is not None}
    listed = queries.archive_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.record_type) for r in listed) == [
        (0, "response"), (0, "revisit"), (0, "revisit"), (1, "response"), (2, "response")]


def test_mix_comes_near_its_targets(spark):
    chance = random.Random(3)
    rows = [(i, chance.choice([None, "a", "b", "c", "d"]), chance.randint(0, 30)) for i in range(3000)]
    rows += [(-1, "empty", 0)]
    sizes = spark.createDataFrame(rows, "key long, source string, size long")
    mixed = mixing.with_copies(sizes, "key", "source", mixing.plan(sizes)).select("row.*", "source_size", "target", "copies").toPandas()
    assert len(mixed) == len(rows) and mixed.copies.between(0, 2).all()
    assert abs(mixed.drop_duplicates("source").target.sum() - 1.5 * mixed["size"].sum()) < 1e-6 * mixed["size"].sum()
    for _, own in mixed.groupby("source", dropna=False):
        assert own.target.iloc[0] <= 2 * own["size"].sum()
        assert abs((own["size"] * own.copies).sum() - own.target.iloc[0]) <= 15


def test_pieces_equal_the_library(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    given = [t or "" for t in texts]
    ids, counts = sentencepieces.Segmenter(model).encode(given)
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(given)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_best_paths_equal_the_library():
    """A small unigram model made for the test, with scores as log probabilities."""
    proto = model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = sentencepieces.UNIGRAM
    for i, piece in enumerate(proto.pieces):
        piece.score = -float(np.log(i + 2)) if piece.type == sentencepieces.NORMAL else piece.score
    model = proto.SerializeToString()
    given = [sentence(random.Random(i), 20, "etaoin shr") for i in range(40)]
    ids, counts = sentencepieces.Segmenter(model).encode(given)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == library.encode(given)


def test_tokens_decode_to_the_text(documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = sentencepieces.encode(documents, "doc_id", "text", model, keep_text=True)
    for row in sentencepieces.decode(tokens, "token_ids", model).collect():
        assert row.decoded == (row.text and row.text.replace("▁", " "))


def test_passages_go_from_later_documents(spark):
    a, b, c = ("line one " * 12).strip(), ("line two " * 12).strip(), ("line three " * 12).strip()
    rows = [(1, f"{a}\n{b}\nshort", None, ""), (2, f"own\n{b}\nshort", None, ""), (3, f"{b}\nnew\n{a}", None, ""), (4, "short", None, ""),
            (5, None, None, ""), (6, "", None, ""), (7, f"{a}\n{b}\nshort", None, ""), (8, c, None, "")]
    found = lines.drop_repeated(spark.createDataFrame(rows, DOCUMENTS), "doc_id", "text", least=80).select("row.doc_id", "text")
    assert {r.doc_id: r.text for r in found.collect()} == {
        1: rows[0][1], 2: "own", 3: "new", 4: "short", 5: None, 6: "", 7: "", 8: c}


def common_lines(later: list, earlier: list, sizes: list, least: int) -> list:
    return lines.common_lines(np.array(later), np.array(earlier), np.array(sizes), least).tolist()


def test_common_passages_are_found_in_any_order():
    """Lines as numbers: 1 and 2 are short and common, 9 is a passage of 300 characters."""
    assert common_lines([9, 1, 7, 2], [1, 5, 2, 6, 9], [300, 4, 5, 5], 150) == [0]
    chance = random.Random(6)
    for _ in range(300):
        earlier, later = ([chance.randrange(6) for _ in range(chance.randint(1, 14))] for _ in range(2))
        size = [0, 10, 20, 40, 60, 80]
        common = {p for i in range(len(later)) for j in range(i + 1, len(later) + 1) if sum(size[x] for x in later[i:j]) >= 100
                  and any(earlier[a:a + j - i] == later[i:j] for a in range(len(earlier))) for p in range(i, j)}
        assert common_lines(later, earlier, [size[x] for x in later], 100) == sorted(common)


def test_long_texts_of_moved_or_blank_lines_take_time_in_proportion():
    """20,000 passages in reverse order, and 400,000 blank lines before a passage."""
    passages = np.arange(20_000)
    began = time.process_time()
    assert len(lines.common_lines(passages, passages[::-1], np.full(20_000, 200), 150)) == 20_000
    blank = pa.RecordBatch.from_pydict({"id": [1], "hashes": [[0] * 400_000 + [7]], "sizes": [[0] * 400_000 + [200]]})
    assert lines.telling_runs(blank, 150).num_rows == 400_001
    assert time.process_time() - began < 4


def test_shards_grow_only_into_the_new_one(documents, texts, nothing):
    rows = sharding.assign_shards(documents, "doc_id", 4).select("row.doc_id", "shard", "slot", "grown_shard").toPandas()
    assert len(rows) == len(texts) and ((rows.shard == rows.grown_shard) | (rows.grown_shard == 4)).all()
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 20_000)
    assert np.bincount(sharding.jump_hash(keys, 10)).min() > 1800
    assert sharding.assign_shards(nothing, "doc_id", 4).count() == 0


def test_quality_counts(spark, documents, texts, nothing):
    trusted = spark.createDataFrame([(i,) for i in range(6, 18)], "doc_id long")
    found = {r.doc_id: r for r in quality.judge(documents, trusted, "doc_id", "text").collect()}
    for i, text in enumerate(texts):
        own, windows = WORD.findall(text or ""), {}
        for at in range(len(own) - 7):
            windows.setdefault(tuple(own[at:at + 8]), []).append(at)
        repeated = {k for places in windows.values() if len(places) > 1 for p in places for k in range(p, p + 8)}
        full = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert row.n_dup_lines == len(full) - len(set(full))
        assert row.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))
        assert not (row.base_failed and row.kept)
    assert quality.judge(nothing, trusted, "doc_id", "text").count() == 0


def brute_components(texts: list) -> dict:
    sets = []
    for text in texts:
        own = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    return {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(documents, texts, nothing):
    found = near_duplicates.near_duplicates(documents, "doc_id", "text").collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts)
    assert near_duplicates.near_duplicates(nothing, "doc_id", "text").count() == 0


def test_copies_with_one_id_cost_no_more_than_others(spark):
    """400 rows with each of two ids, some with another text than the rest."""
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(i % 2, text if i % 2 else text + " end", None, "") for i in range(800)] + [(0, "quite another text with a few more words", None, "")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENTS), "doc_id", "text").collect()
    assert len(found) == 801 and {r.component_id for r in found} == {0}


def test_sketches_never_overstate_the_difference():
    chance = np.random.default_rng(2)
    for size in (3, 40, 900):
        a = np.unique(chance.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
        b = np.unique(np.concatenate((a[size // 3:], chance.integers(0, 2**63, size // 2).astype(np.uint64))))
        assert near_duplicates.hamming(near_duplicates.bit_sketch(a), near_duplicates.bit_sketch(b)) <= len(np.setxor1d(a, b))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    assert {r.node: r.component for r in components.components(links).collect()} == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_neighbours_equal_brute_force(spark):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(300, 16)).astype(np.float32)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (910, [0.0] * 16), (920, [float("nan")] * 16), (930, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, "vec_id", "embedding", F.col("vec_id") % 50 == 0).toPandas()
    assert set(found.query_id) == {0, 50, 100, 150, 200, 250}
    for query, own in found.groupby("query_id"):
        apart = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        assert own.sort_values("rank").id.tolist() == [i for i in np.lexsort((np.arange(300), apart)) if i != query][:10]


def test_neighbours_are_all_found_in_a_larger_table(spark):
    """Directions without clusters, more than any index of prefixes could offer to each query."""
    vectors = np.random.default_rng(9).normal(size=(40_000, 64)).astype(np.float32)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.array(list(vectors))}))
    found = neighbours.nearest(table, "vec_id", "embedding", F.col("vec_id") % 1000 == 0).toPandas()
    assert found.query_id.nunique() == 40
    for query, own in found.groupby("query_id"):
        apart = ((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1)
        assert own.sort_values("rank").id.tolist() == np.argsort(apart)[1:11].tolist()


def test_section_tokens_add_up(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        encoding, _ = token_counts.encoder(file.read())
    assert isinstance(encoding, tiktoken.Encoding)
    for row in token_counts.count_tokens(documents, "doc_id", ["source", "text"], path).collect():
        source = [None, "a", "b"][row.doc_id % 3] or ""
        assert row.n_tokens == len(encoding.encode_ordinary(f"{source}\n{texts[row.doc_id] or ''}")) == sum(s.n_tokens for s in row.sections)


def test_a_crossing_token_goes_where_most_of_it_is():
    assert token_counts.attribute(np.array([2, 3, 2]), np.array([3, 4])).tolist() == [1, 2]
    assert token_counts.attribute(np.array([2]), np.array([1, 1])).tolist() == [1, 0]


def test_languages_are_told_apart(spark, nothing):
    """Two invented languages that differ in their letters' frequencies."""
    chance = random.Random(8)
    letters = {"xx": "aaeeiimnrst", "yy": "oouukkzzgbd"}
    rows = [(i, sentence(chance, 30, letters[name]), name) for i in range(200) for name in [chance.choice(["xx", "yy"])]]
    table = spark.createDataFrame(rows + [(900, None, "xx"), (901, "12 !?", "yy")], "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 100"), "doc_id", "text", "lang")
    found = {r.doc_id: r for r in language.identify(table, "doc_id", "text", model).collect()}
    assert all(found[i].language == name and not found[i].rejected and 0 <= found[i].score <= 1 for i, _, name in rows)
    assert all(found[i].language == "und" and found[i].rejected and found[i].score == 0 for i in (900, 901))
    assert language.accepted(table, "text", model).count() == 200
    assert language.train(nothing, "doc_id", "text", "source").languages == ()


def test_texts_in_unknown_languages_are_rejected(spark):
    """Three invented languages, of which the model learns two."""
    chance = random.Random(8)
    letters = {"xx": "aaeeiimnrst", "yy": "oouukkzzgbd", "zz": "clfvhwpqjyx"}
    rows = [(i, sentence(chance, 30, letters[name]), name) for i in range(300) for name in [chance.choice(["xx", "yy", "zz"])]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 150 and lang <> 'zz'"), "doc_id", "text", "lang")
    assert all(r.rejected == (rows[r.doc_id][2] == "zz") for r in language.identify(table, "doc_id", "text", model).collect())


def test_one_row_of_each_group_stays(spark):
    """Repeated rows and rows without an id are documents like any other."""
    chance = random.Random(12)
    one, two, three = (sentence(chance, 60) for _ in range(3))
    docs = spark.createDataFrame([(3, one), (3, one), (None, one), (None, two), (None, two), (5, three), (4, three)],
                                 "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_repeated_lines):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == [(0, two), (3, one), (4, three)]
