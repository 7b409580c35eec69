"""Phrases whose words occur together far more often than apart, ranked for each language.

Words are counted first, then phrases of two words, then those of three.  A
phrase is counted only if both shorter phrases in it are frequent, which
leaves out most of them, since most phrases occur once.  A bitmap of fixed
size tells tasks what is frequent; a phrase that it lets through by chance is
counted and then found rare.

Tasks count in a trie of word numbers.  Its upper levels are few: below a
first word lies a hash table of all phrases that start with it, and a table
that grows too large is burst into one per second word.  When a trie is full,
its largest subtrees leave it, each as a run sorted by word numbers, and
Spark adds up the runs phrase by phrase.  So memory depends neither on the
size of a partition nor on its vocabulary, and a frequent first word is no
one task's burden.

- Null texts count as empty, a null language as ``und``.
- Repeated rows count each time.  An empty table gives no rows.
- Long texts are counted in overlapping chunks.
- Columns other than ``text`` and ``lang`` are not read.
"""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtally.llm.frames import read_table, stored
from simtally.llm.textbytes import map_batches

# Full stop, comma, semicolon, colon, exclamation and question mark, and line breaks end a piece of text.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# Every end becomes a full stop and a tab becomes a space.
PLAIN = bytes.maketrans(PIECE_ENDS + b"\t", b"." * len(PIECE_ENDS) + b" ")

# Word numbers take 21 bits each: three of them and nothing else fit a key.
BITS = 21
FIRST, SECOND = 2 * BITS, BITS
MAX_WORDS = 1 << BITS

CHUNK_BYTES = 1 << 20
BURST_PHRASES = 50_000
# Phrases and different words that the tries of one task hold.
TRIE_PHRASES = 500_000

# Places of the bitmap of frequent phrases; it takes 8 MB.
PLACES = 1 << 26
FACTOR = 1_000_003

RUNS = "lang string, phrase binary, n long"


class WordNumbers(dict):
    """Numbers words as they come, and keeps a hash of each."""

    def __init__(self, lang: str):
        super().__init__({b".": 0})  # number 0 stands for the end of a piece
        self.seed = zlib.crc32(lang.encode() + b" ")
        self.hashes = array("q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.hashes.append(zlib.crc32(word, self.seed))
        return number


def place_of(lang: Column, phrase: Column) -> Column:
    """The place of a phrase in the bitmap."""
    return F.aggregate(
        F.split(phrase, " "), F.lit(0).cast("long"),
        lambda place, word: (place * FACTOR + F.crc32(F.concat(lang, F.lit(" "), word).cast("binary"))) % PLACES,
    )


def frequent_places(phrases: DataFrame) -> np.ndarray:
    """The bitmap of some phrases: 8 MB, however many there are."""
    place = place_of(F.col("lang"), F.col("phrase")) + 1
    blocks = phrases.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(PLACES // 8, np.uint8)
    for block, bits in blocks.collect():
        bitmap[(block - 1) * len(bits) : block * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


class PhraseTrie:
    """Counts of the phrases of ``length`` words, by the numbers of their words.

    Only phrases whose shorter phrases are in the bitmap ``frequent`` are
    counted.  Next to single words, the key 0, which has no words, counts all
    words.
    """

    def __init__(self, lang: str, length: int, frequent: np.ndarray | None = None, burst: int = BURST_PHRASES):
        self.lang, self.length, self.frequent, self.burst = lang, length, frequent, burst
        self.clear()

    def clear(self) -> None:
        self.numbers = WordNumbers(self.lang)
        self.tables: dict[int, dict[int, int]] = {}
        self.opened: set[int] = set()
        self.size = 0

    def add(self, text: bytes, seen: int = 0) -> None:
        """Count a text in which lone full stops end pieces; phrases within its first ``seen`` words are known."""
        words = text.split()
        word = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        n = max(0, len(word) - self.length + 1)
        whole = np.arange(n) + self.length > seen
        keys = np.zeros(n, np.int64)
        for i in range(self.length):
            part = word[i : i + n]
            whole &= part > 0
            keys |= part << (FIRST - i * BITS)
        if self.length == 1:
            keys = np.concatenate([np.zeros(int(whole.sum()), np.int64), keys[whole]])
        else:
            hashes = np.frombuffer(self.numbers.hashes, np.int64)[word]
            place = np.zeros(n + 1, np.int64)
            for i in range(self.length - 1):
                place = (place * FACTOR + hashes[i : i + n + 1]) % PLACES if n else place
            known = self.frequent[place >> 3] >> (place & 7) & 1 > 0
            keys = keys[whole & known[:-1] & known[1:]]
        self._put(*np.unique(keys, return_counts=True), FIRST)

    def _put(self, keys: np.ndarray, counts: np.ndarray, level: int) -> None:
        """Add sorted keys to the tables of their first word, or first two words if that table has burst."""
        tops = keys >> level << level
        cuts = [0, *(np.flatnonzero(tops[1:] != tops[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            top = int(tops[start])
            if level == FIRST and top in self.opened:
                self._put(keys[start:end], counts[start:end], SECOND)
                continue
            table = self.tables.setdefault(top, {})
            before = len(table)
            for key, n in zip(keys[start:end].tolist(), counts[start:end].tolist()):
                table[key] = table.get(key, 0) + n
            self.size += len(table) - before
            if level == FIRST and len(table) > self.burst:
                self.opened.add(top)
                del self.tables[top]
                self.size -= len(table)
                sorted_keys = np.array(sorted(table), np.int64)
                self._put(sorted_keys, np.fromiter(map(table.__getitem__, sorted_keys.tolist()), np.int64), SECOND)

    def spill(self, keep: int = 0) -> Iterator[dict]:
        """Take out the largest subtrees until ``keep`` phrases are left, in runs sorted by key."""
        names = pa.array(self.numbers, pa.binary())
        tops = sorted(self.tables, key=lambda top: len(self.tables[top]))
        while self.size > keep and tops:
            taken: dict[int, int] = {}
            while tops and self.size > keep and len(taken) < self.burst:
                table = self.tables.pop(tops.pop())
                self.size -= len(table)
                taken.update(table)
            all_words = taken.pop(0, 0)
            if all_words:
                yield {"lang": [self.lang], "phrase": [b""], "n": [all_words]}
            keys = np.array(sorted(taken), np.int64)
            parts = [names.take(pa.array(keys >> FIRST - i * BITS & MAX_WORDS - 1)) for i in range(self.length)]
            phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()))
            yield {"lang": [self.lang] * len(keys), "phrase": phrases, "n": [taken[key] for key in keys.tolist()]}


def chunks(texts: list[bytes], context: int) -> Iterator[tuple[bytes, int]]:
    """The texts in plain form, joined or cut into chunks of similar size.

    A chunk that goes on within a text starts with the last ``context`` words
    before it; their number comes with it.
    """
    held, size = [], 0
    for text in texts:
        plain = text.lower().translate(PLAIN).replace(b".", b" . ")
        before: list[bytes] = []
        start = 0
        while len(plain) - start > CHUNK_BYTES:
            end = plain.find(b" ", start + CHUNK_BYTES)
            if end < 0:
                break
            chunk = b" ".join([*before, plain[start:end]])
            yield chunk, len(before)
            before, start = chunk.rsplit(None, context)[-context:] if context else [], end
        if before:
            yield b" ".join([*before, plain[start:]]), len(before)
            continue
        held.append(plain[start:])
        size += len(held[-1])
        if size > CHUNK_BYTES:
            yield b" . ".join(held), 0
            held, size = [], 0
    if held:
        yield b" . ".join(held), 0


def count_runs(batches: Iterator[pa.RecordBatch], new_trie: Callable[[str], PhraseTrie], trie_phrases: int) -> Iterator[dict]:
    """Phrase counts of a partition, as the runs that its tries spill."""
    tries: dict[str, PhraseTrie] = {}
    for batch in batches:
        by_lang = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            by_lang[lang].append(text or b"")
        for lang, texts in by_lang.items():
            trie = tries.setdefault(lang, new_trie(lang))
            for chunk, seen in chunks(texts, trie.length - 1):
                trie.add(chunk, seen)
                while sum(t.size for t in tries.values()) > trie_phrases:
                    largest = max(tries.values(), key=lambda t: t.size)
                    yield from largest.spill(largest.size // 2)
                while sum(len(t.numbers) for t in tries.values()) > trie_phrases + len(tries):
                    largest = max(tries.values(), key=lambda t: len(t.numbers))
                    yield from largest.spill()
                    largest.clear()
    for trie in tries.values():
        yield from trie.spill()


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """Words and phrases that occur ``least`` times in a language: ``lang, phrase, words, a``.

    The empty phrase, of 0 words, has the number of all words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    context = docs.sparkSession.sparkContext
    levels: list[DataFrame] = []
    for length in range(1, longest + 1):
        frequent = context.broadcast(frequent_places(levels[-1].where("words > 0")) if levels else None)

        def work(batches: Iterator[pa.RecordBatch], length=length, frequent=frequent) -> Iterator[dict]:
            return count_runs(batches, lambda lang: PhraseTrie(lang, length, frequent.value), trie_phrases)

        totals = map_batches(texts, work, RUNS).groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
        is_empty = F.octet_length("phrase") == 0
        kept = totals.where((F.col("a") >= least) | is_empty).select(
            "lang", F.col("phrase").cast("string").alias("phrase"), F.when(is_empty, 0).otherwise(length).alias("words"), "a"
        )
        levels.append(stored(kept, "phrases"))
    return reduce(DataFrame.unionByName, levels)


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000, trie_phrases: int = TRIE_PHRASES
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` (at most three) words of each language.

    A phrase must occur ``least`` times.  Cut in two, it scores its count
    squared over the counts of both parts, in millionths; its weakest cut
    decides.  A phrase is left out if a longer one that contains it, and occurs ``least`` times, has ``share``
    percent of its occurrences or more.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the counts of the
    phrase, of the two parts and of all words of the language.
    """
    counts = count_phrases(docs, longest, least, trie_phrases)
    parts = counts.where("words > 0")
    candidates = counts.where("words > 1")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - words)").alias("right"),
    )
    lefts = parts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    rights = parts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    # Decimals of 38 digits hold a million times the square of any count below 10^16.
    exact = "(1000000 * cast(a as decimal(16)) * cast(a as decimal(16))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"
    scored = (
        cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut"))
    )
    # Of a phrase of three words, the first two and the last two.
    inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    around = candidates.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.hash("phrase"), F.lit(64)).alias("share"))
    # Each of 64 shares of a language's phrases gives its best, so that no task ranks a whole language.
    for group in (["lang", "share"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of ``documents``."""
    return collocations(read_table(spark, source_dir, "documents"))


# The same in DuckDB's SQL.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), places AS (
    SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words
), phrases AS (
    SELECT lang, unnest(range(1, least(3, len(w) - i + 1) + 1)) AS m, w, i FROM places
), counts AS (
    SELECT lang, m, array_to_string(w[i : i + m - 1], ' ') AS phrase, count(*) AS a FROM phrases GROUP BY ALL
), totals AS (
    SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE m = 1 GROUP BY lang
), cuts AS (
    SELECT lang, m, phrase, a, unnest(range(1, m)) AS k FROM counts WHERE m > 1 AND a >= 10
), scored AS (
    SELECT c.*, l.a AS l, r.a AS r, (1000000 * c.a::HUGEINT * c.a // (l.a::HUGEINT * r.a))::BIGINT AS score
    FROM cuts c
    JOIN counts l ON l.lang = c.lang AND l.phrase = array_to_string(string_split(c.phrase, ' ')[1 : c.k], ' ')
    JOIN counts r ON r.lang = c.lang AND r.phrase = array_to_string(string_split(c.phrase, ' ')[c.k + 1 :], ' ')
), weakest AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), kept AS (
    SELECT * FROM weakest s WHERE NOT EXISTS (
        SELECT 1 FROM counts longer
        WHERE longer.lang = s.lang AND longer.m = 3 AND s.m = 2 AND longer.a >= 10 AND 100 * longer.a >= 50 * s.a
          AND (starts_with(longer.phrase, s.phrase || ' ') OR ends_with(longer.phrase, ' ' || s.phrase)))
)
SELECT k.lang, row_number() OVER (PARTITION BY k.lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM kept k JOIN totals t ON t.lang = k.lang
QUALIFY rank <= 2000
"""
