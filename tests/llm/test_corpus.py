from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

import corpus_pipeline
from shelfnet.llm.mixing import mixed_documents
from shelfnet.llm.packed_integers import pack, unpack
from shelfnet.llm.token_counts import encoded_lengths, length_histogram
from shelfnet.llm.token_files import token_stream
from shelfnet.llm.tokens import WordEncoder, vocabulary_path
from shelfnet.llm.vector_search import nearest_vectors
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def ids_of():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("values", [[], [5], [0, 2**32 - 1], [7] * 1024, [7] * 1023 + [2**31], range(5000)])
def test_packed_integers_round_trip(values):
    values = np.array(values, dtype=np.uint32)
    assert unpack(pack(values)).tolist() == values.tolist()


def test_word_encoder_equals_whole_texts(ids_of):
    encoder = WordEncoder(vocabulary_path(), remember=3)
    odd = ["it's 12.5,6 ...a.b,c &&&. d,,<|endoftext|> x\x1cy z ̀a İI ΑΣ Σ. é. É,", "a  b\t\tc\r\nd", "don't.'s 'tis", "100 0 00", "_a_ …b… «c»."]
    for text in [*odd, sentence(1, 50), *odd]:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == ids_of(text), text


def test_token_files(spark, docs, doc_rows, no_docs, ids_of):
    got = sorted(token_stream(spark, docs).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text) in zip(got, sorted((r[:2] for r in doc_rows), key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = np.array([*ids_of(text), 2], dtype="<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_stream(spark, no_docs).count() == 0


def test_length_histogram(spark, docs, doc_rows, ids_of):
    lengths = sorted(len(ids_of(r[1])) for r in doc_rows)
    got = {r.n_tokens: r for r in length_histogram(encoded_lengths(docs, vocabulary_path())).collect()}
    assert sorted(got) == sorted(set(lengths))
    for limit, row in got.items():
        short = [n for n in lengths if n <= limit]
        assert (row.n_docs, row.docs_up_to, row.tokens_up_to) == (lengths.count(limit), len(short), sum(short))
        assert row.truncated_tokens == sum(min(n, limit) for n in lengths)


def test_mix_meets_targets(spark, no_docs):
    rows = [(i, f"s{i % 4}" if i % 4 else None, "w " * (i % 13)) for i in range(3000)] + [(5000, "big", "w " * 9000), (5001, "s1", None)]
    docs = spark.createDataFrame([*rows, rows[7]], "doc_id long, source string, text string")
    got = mixed_documents(spark, docs, [3, 1, 2]).collect()
    assert len(got) == len(rows) + 1 and sorted(got) == sorted(mixed_documents(spark, docs.repartition(5), [3, 1, 2]).collect())
    source = {r[0]: r[1] for r in rows}
    total = sum(r.size for r in got)
    targets = {source[r.doc_id]: r.target for r in got}
    assert math.isclose(sum(targets.values()), 1.5 * total)
    for name, target in targets.items():
        own = [r for r in got if source[r.doc_id] == name]
        assert target <= 2 * own[0].source_size and own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    assert mixed_documents(spark, no_docs, [1]).count() == 0


def test_rows_alike_divide_their_copies(spark):
    rows = [(1, "a", "w " * 20)] * 1000 + [(2 + i, "b", "w " * 10) for i in range(50)]
    got = mixed_documents(spark, spark.createDataFrame(rows, "doc_id long, source string, text string"), [1, 2]).collect()
    for ids in ({1}, set(range(2, 52))):
        own = [r for r in got if r.doc_id in ids]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 20 and max(r.copies for r in own) - min(r.copies for r in own) <= 1


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 7]) for i in range(300)]
    odd = [(900, None), (901, [None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (904, [1.0]), (None, [1.0] * 4)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows}
    want = []
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    queries = vectors.filter("vec_id % 50 = 0")
    for block in (4096, 4):
        assert sorted(map(tuple, nearest_vectors(vectors, queries, block=block).collect())) == want
    assert nearest_vectors(vectors.limit(0), queries).count() == 0


def test_stages_keep_columns_and_clean_documents(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    rows = [(i, sentence(i, 80), "en", f"s{i % 3}", 0) for i in range(30)] + [(40, sentence(4, 80), "en", "s1", 0), (41, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(rows[9][1].split()[5:30]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = set(range(30)) | {40, 41}
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:3], ({41}, {40}, {9})):
        docs = corpus_pipeline.written(spark, stage(spark, docs, folder), name)
        left -= gone
        assert {r.doc_id for r in docs.collect()} == left and docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert 0 < corpus_pipeline.run(spark, folder).count() <= 2 * len(left)
