from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from shelfnet.llm.token_alignment import aligned_documents
from shelfnet.llm.tokens import vocabulary_path

PATHS = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def ends_of():
    """Ids of both sides with the byte where each ends, from the tokenizers' own encoding of whole texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one, two = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    one.encode_special_tokens = True
    # The first 256 ids are the single bytes: printable ones in order, then the others in order.
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    byte = {one.id_to_token(i): b for i, b in enumerate(printable + [b for b in range(256) if b not in printable])}

    def sides(text):
        raw = (" " + text).encode()
        a = [(i, bytes(byte[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()) for i in two.encode(text) for p in [two.id_to_piece(i)]]
        if any(b"".join(t for _, t in side) != raw for side in (a, b)):
            return None
        out = []
        for side in (a, b):
            end, ends = 0, []
            for i, token in side:
                end += len(token)
                ends.append((end, i))
            out.append(ends)
        return out

    return sides


def expected(texts, sides):
    found = []
    for text in texts:
        both, groups = sides(text) if text else None, []
        if both:
            common, left = {e for e, _ in both[0]} & {e for e, _ in both[1]}, [iter(side) for side in both]
            for _ in common:
                groups.append([[], []])
                for side, ids in zip(left, groups[-1]):
                    for end, i in side:
                        ids.append(i)
                        if end in common:
                            break
        found.append((groups, Counter((a, b) for one, two in groups for a in one for b in two)))
    counts = Counter(pair for _, linked in found for pair in linked)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    for groups, linked in found:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(linked.values()),
            sum(n for (a, b), n in linked.items() if counts[a, b] == best[a]), sum(n * counts[p] for p, n in linked.items()),
            sha256(written.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("shared_pairs", [1 << 21, 40, 0])
def test_alignment_equals_brute_force(spark, docs, doc_rows, no_docs, ends_of, shared_pairs):
    rng = random.Random(8)
    parts = [" the", "ing", "é", "漢", "😀", " ", "\n", "\r", "\t", "　", "▁", "<|endoftext|>", "<s>", "<0x41>", "don't", "1984", "\x00", "  "]
    rows = [(i, t) for i, t, *_ in doc_rows] + [(100 + i, "".join(rng.choices(parts, k=rng.randint(1, 15)))) for i in range(200)]
    rows += [(7, "xyz" * 3000), (7, "the end"), (7, "the end")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "'x' AS first", "2 AS pair").repartition(4)
    got = aligned_documents(spark, table, *PATHS, shared_pairs=shared_pairs).collect()
    want = [(i, *row) for (i, _), row in zip(rows, expected([t for _, t in rows], ends_of))]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert aligned_documents(spark, no_docs, *PATHS).count() == 0
