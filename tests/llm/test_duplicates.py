from __future__ import annotations

import random
import re

import numpy as np

from shelfnet.llm.near_duplicates import near_duplicate_groups
from shelfnet.llm.repeated_lines import _entries, _shortest, repeated_lines, split_lines, without_repeats
from shelfnet.llm.setsketch import SetSketch, plausible
from shelfnet.llm.shingles import ShingleSets, WordHasher, mix, shingle_sets
from shelfnet.operators.components import connected_components
from tests.llm.conftest import sentence


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def smallest_reachable(sets: dict[int, set], percent: int) -> dict[int, int]:
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a] | sets[b])):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_groups_equal_all_pairs(spark, docs, doc_rows):
    got = {r.doc_id: r for r in near_duplicate_groups(spark, docs).collect() if r.doc_id is not None}
    sets = {r[0]: shingles(r[1], 5) for r in doc_rows if r[0] is not None}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == smallest_reachable(sets, 80)
    assert all(r.kept == (i == r.component_id) for i, r in got.items())
    assert [got[i].component_id for i in (1, 2, 3, 9)] == [0, 0, 0, 8]


def test_families_larger_than_a_block(spark):
    base = sentence(9, 60).split()
    rng = random.Random(5)
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(60)] = f"w{rng.randrange(9)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(spark, docs, block=8).collect()}
    assert got == smallest_reachable({i: shingles(t, 5) for i, t in rows}, 80)


def test_no_documents(spark, no_docs):
    assert near_duplicate_groups(spark, no_docs).count() == 0
    assert repeated_lines(spark, no_docs).count() == 0


def test_registers_merge_by_maximum():
    values = mix(np.arange(900, dtype=np.uint64))
    sketch = SetSketch(64)
    one, two, both = (sketch.sketch(ShingleSets(v, np.array([0, len(v)]))) for v in (values[:600], values[300:], values))
    assert (np.maximum(one, two) == both).all()


def test_shingle_sizes():
    sets = shingle_sets([b"A b c", None, b"", b"a  B\tc", b"a a a a a"], 2, WordHasher())
    assert sets.sizes.tolist() == [2, 0, 0, 2, 1]
    assert sets.values[:2].tolist() == sets.values[2:4].tolist()


def test_components_of_chain_and_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (5, 4)]
    got = {r.id: r.component for r in connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_pairs_at_the_limit_stay_plausible():
    # Registers of two sets of nine that share eight are equal in 0.808 of all cases, and as often above as below.
    others = np.random.default_rng(3).choice(np.array([99, 100, 101], np.uint8), (200_000, 130), p=[0.096, 0.808, 0.096])
    kept = plausible(np.full(130, 100, np.uint8), others, 9, np.full(len(others), 9), 0.8)
    assert (~kept).sum() < 4  # fewer than the two in 100,000 that share no bucket
    assert not plausible(np.full(130, 100, np.uint8), np.full((1, 130), 99, np.uint8), 9, np.array([9]), 0.8).any()


def test_line_segments_compile(spark, docs, capsys):
    """The JVM leaves generated methods of over 8000 bytes uncompiled, which takes several times as long a line."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the adaptive plan shows no code before it runs
    try:
        _entries(split_lines(docs), _shortest(2, 40))[0].explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_short_lines_allow_fewer_edits(spark):
    line = sentence(12, 40).replace(" ", "")
    texts = [line[:25], f"{line[:12]},{line[12:25]}", f"{line[:3]}XY{line[5:25]}", line[30:69], f"{line[30:69]}!", f"{line[30:69]}!?", line[80:98], line[80:99]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.class_doc, r.n_texts) for r in repeated_lines(spark, docs).collect()}
    assert got == {0: (0, 2), 1: (0, 2), 2: (2, 1), 3: (3, 3), 4: (3, 3), 5: (3, 3), 6: (6, 1), 7: (7, 1)}


def test_line_classes_equal_brute_force(spark):
    """Families of near copies, chains of them, and lines with common segments, by comparing all pairs."""
    rng = random.Random(8)

    def changed(line: str) -> str:
        for _ in range(rng.randint(1, 2)):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "x", "yz"[rng.randint(0, 1)] + line[at]]) + line[at + 1 :]
        return line

    lines = []
    for length in (12, 19, 20, 22, 38, 40, 41, 60):
        start = sentence(length, 30)[:length].strip().ljust(length, "o")
        family = [start]
        family += [changed(start) for _ in range(12)]
        for _ in range(12):
            family.append(changed(family[-1]))
        lines += family + [start[: length // 2] + sentence(length + i, 30)[: length // 2].strip() for i in range(6)]
    lines = [line.strip() for line in lines]

    def distance(one: str, two: str) -> int:
        row = list(range(len(two) + 1))
        for i, c in enumerate(one, 1):
            last, row = row, [i]
            for j, d in enumerate(two, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
        return row[-1]

    want = list(range(len(lines)))
    for i, one in enumerate(lines):
        for j, two in enumerate(lines[:i]):
            shorter = min(len(one), len(two))
            if want[i] != want[j] and distance(one, two) <= (shorter >= 20) + (shorter >= 40):
                low, high = sorted((want[i], want[j]))
                want = [low if x == high else x for x in want]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: (r.class_doc, r.n_copies, r.n_texts) for r in repeated_lines(spark, docs).collect()}
    for i, first in enumerate(want):
        same = [line for line, x in zip(lines, want) if x == first]
        assert got[i] == (first, len(same), len(set(same))), lines[i]


def test_repeated_lines(spark):
    line = sentence(11, 12)
    texts = [f"{line}\nshort\n\n{line[:20]}X{line[20:]}", f"  {line[1:]} \nshore", None, "", f"{line[:5]}{line[8:]}Z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = repeated_lines(spark, docs)
    got = {(r.doc_id, r.line_no): (r.class_doc, r.class_line, r.n_copies, r.n_texts, r.kept) for r in lines.collect()}
    assert got == {
        (0, 0): (0, 0, 3, 3, True), (0, 1): (0, 1, 1, 1, True), (0, 3): (0, 0, 3, 3, False),
        (1, 0): (0, 0, 3, 3, False), (1, 1): (1, 1, 1, 1, True), (4, 0): (4, 0, 1, 1, True),
    }
    left = {r.doc_id: r.text for r in without_repeats(docs, lines).collect()}
    assert left == {0: f"{line}\nshort\n", 1: "shore", 2: None, 3: "", 4: texts[4]}
