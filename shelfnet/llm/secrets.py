"""Finds secrets in texts: known forms, and values that would be hard to guess.

Known forms are assignments to credential names, access key ids and long
hexadecimal strings. Beyond them, a value next to a credential word counts as
a secret if an attacker would need many guesses for it. The guess cost is the
cheapest way to build the value from common words, dates, repeats, keyboard
walks and single characters. Which words are common is counted over all
documents, so that ordinary words after a credential word are no secrets.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.session import written
from shelfnet.sources.tables import table_path

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Credential words and what links them with a value, more loosely than ``ASSIGN``.
CONTEXT = re.compile(
    r"""(?ai)(?:passwords?|passwd|passphrase|pwd|secret|token|api[_-]?key|credentials?)["']?"""
    r"""(?:\x20*(?::=|=>|[:=])\x20*|\x20+is\x20+)["']?([^\s"'<>,;]{6,})"""
)
#: Each text with an assignment or a context has one of these.
CREDENTIAL_WORDS = ("passw", "passphrase", "pwd", "secret", "token", "key", "credential")
KINDS = ("assign", "access", "hex", "guess")

#: Words that people build passwords from, the most common first.
COMMON_WORDS = """password admin welcome login master dragon monkey letmein football baseball iloveyou
sunshine princess shadow superman michael jordan hunter charlie thomas jennifer soccer summer winter spring autumn
secret test guest user root default changeme server system computer internet network office company love hello
flower cookie orange banana cheese chocolate pepper ginger tiger lion eagle falcon phoenix batman trustno starwars
pokemon matrix freedom whatever nothing killer money lucky golden silver diamond purple yellow green black white blue
red house home family mother father sister brother baby angel heaven jesus happy smile magic music guitar player
game online access manager service account private public database backup temp demo sample example pass word key
token value string none null true false invalid incorrect required expired missing wrong correct valid empty optional
encrypted hashed stored needed unknown disabled enabled rejected accepted revoked case-sensitive""".split()
_RANK = {word: i + 1 for i, word in enumerate(COMMON_WORDS)}
#: The dictionary of a corpus has at most so many words, each of 3 to ``_LONGEST`` characters and from two documents or more.
DICTIONARY_SIZE = 100_000
_LONGEST = 24
_WORD = re.compile(r"\b[^\W\d_]++(?:[-'][^\W\d_]++)*+\b")
#: Digits and signs that stand for letters.
_PLAIN = str.maketrans("013457@$!", "oleastasi")
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {pair for row in _ROWS for r in (row, row[::-1]) for pair in zip(r, r[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)?\d\d")
#: Guesses for one character that fits no pattern, by kind, as powers of ten.
_DIGIT, _LETTER, _SIGN = 1.0, math.log10(26), 1.5


def guess_cost(value: str, ranks: Mapping[str, int] = _RANK) -> float:
    """Power of ten of the guesses that the cheapest split of ``value`` needs; ``ranks`` numbers known words, the most common first."""
    low = value.lower()
    value = value if len(low) == len(value) else low
    plain = low.translate(_PLAIN)
    n = len(low)
    best = [0.0] + [math.inf] * n

    def offer(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for i in range(n):
        c, cost = low[i], best[i]
        offer(i + 1, cost + (_DIGIT if c.isdigit() else _LETTER if c.isalpha() else _SIGN))
        for end in range(i + 3, min(n, i + _LONGEST) + 1):
            rank = ranks.get(plain[i:end])
            if rank:
                changed = value[i:end] != plain[i:end]
                offer(end, cost + math.log10(2 * rank) + changed)
        date = _DATE.match(low, i)
        if date:
            offer(date.end(), cost + (2.1 if date.end() - i == 4 else 4.6))
        if i and low[i - 1] == c and (i < 2 or low[i - 2] != c):
            end = i + 1
            while end < n and low[end] == c:
                end += 1
            offer(end, best[i - 1] + 1.5 + math.log10(end - i + 1))
        if (i == 0 or (low[i - 1], c) not in _STEPS) and i + 1 < n:
            end = i + 1
            while end < n and (low[end - 1], low[end]) in _STEPS:
                end += 1
            if end - i >= 3:
                offer(end, cost + 1.7 + math.log10(end - i))
    return best[n]


def find_secrets(text: str | None, least_cost: float = 9.0, ranks: Mapping[str, int] = _RANK) -> list[tuple[int, int, str]]:
    """Spans (start, rank of the kind in ``KINDS``, end) in code points, in order.

    ``guess`` spans cover only the value and never touch an access key id or a
    hexadecimal string. Inside an assignment they tell that its value is hard
    to guess. The time for a value grows with its length.
    """
    if not text:
        return []
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    low = text.lower()
    if any(word in low for word in CREDENTIAL_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        keys = [(s, e) for s, kind, e in found if kind]
        for m in CONTEXT.finditer(text):
            start, end = m.start(1), m.start(1) + len(m[1].rstrip(".!?)"))
            if all(end <= s or e <= start for s, e in keys) and guess_cost(text[start:end], ranks) >= least_cost:
                found.append((start, 3, end))
    return sorted(found)


def words_of(text: str) -> set[str]:
    """Different words of a text in lower case, compounds also by their parts; values of credentials are left out."""
    low = text.lower()
    if any(word in low for word in CREDENTIAL_WORDS):
        low = CONTEXT.sub(" ", low)
    words = set(_WORD.findall(low))
    words |= {part for word in words if "-" in word or "'" in word for part in re.split("[-']", word)}
    return {word for word in words if 3 <= len(word) <= _LONGEST}


def word_ranks(docs: DataFrame, size: int = DICTIONARY_SIZE) -> dict[str, int]:
    """Ranks of the words that most documents have, and of ``COMMON_WORDS``.

    At most ``size`` words are taken from the documents; of words that are
    equally frequent either all or none are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(word for text in batch.column("text") for word in words_of(text.as_py() or ""))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "docs"])

    counts = docs.select("text").mapInArrow(run, "word string, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    counts = written(docs.sparkSession, counts.filter("docs > 1"), "words")
    least, taken = None, 0
    for row in sorted(counts.groupBy("docs").agg(F.count("*").alias("words")).collect(), reverse=True):
        taken += row.words
        if taken > size:
            break
        least = row.docs
    rows = counts.filter(F.col("docs") >= least).collect() if least else []
    ranks = {row.word: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (-r.docs, r.word)))}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in _RANK.items()}


def documents_with_secrets(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_guess.

    ``spans`` lists all spans as kind:start:end, joined by commas, and
    ``base_sha256`` is the digest of such a list of the known forms only. A
    null text has none.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = find_secrets(text.as_py(), ranks=ranks.value)
                known, every = (",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans if k < limit) for limit in (3, 4))
                counts = [sum(k == kind for _, k, _ in spans) for kind in range(4)]
                rows.append((*counts[:3], hashlib.sha256(known.encode()).hexdigest(), every, counts[3]))
            columns = [pa.array(c) for c in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_guess"])

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_guess long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all landed documents."""
    return documents_with_secrets(spark.read.parquet(table_path(folder, "documents")))
