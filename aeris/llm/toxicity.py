"""Score documents for toxicity with a string-kernel support vector machine over their words.

The kernel counts common subsequences of three letters, each weighted down by the gaps inside it, so an
insult with letters added or marks strewn in still resembles the plain one. Nyström landmarks turn the
kernel into a short feature vector on which a linear machine is trained. A document scores as its most
toxic word.

Two machines share the work. The coarse one is linear in the subsequences, so it folds into one table and
rates every word at the price of one landmark. Words that it does not clear go to the fine one, which
compares them with every landmark by a power of the kernel, and tells insults from clean words built of
the same parts.

Only documents carry labels. Which words the label of a document comes from is learned first: a word is
an example of toxicity if it stands after many different words in toxic documents and in hardly any
clean one. Copies of a document repeat their neighbours too, so they count once. Words of clean
documents are the other examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.llm.words import WordMemory, running, slices, split_words, text_bytes
from aeris.session import stored
from aeris.sources.tables import read_table

#: Most labelled documents that the machine is fitted on, drawn by the hash of their key.
MOST_DOCUMENTS = 10_000
#: Most words of clean documents that serve as examples.
MOST_CLEAN_WORDS = 6_000
#: Most toxic words among the landmarks of a machine, those with the strongest evidence; all of them are examples.
#: The fine machine has as many clean landmarks again.
LANDMARKS = 160
#: Power of the kernel that the fine machine uses.
SHARPNESS = 4
#: Coarse scores from here on are left to the fine machine.
UNCLEAR = -0.6
#: Price of a misplaced example against a plainer machine.
PENALTY = 1.0
#: Share of a toxic word's weight that its gapped forms have, so that they yield to clean words.
GAPPED = 0.2
#: Weight of each letter position that a subsequence spans.
DECAY = 0.7
#: Least evidence for a word of toxic documents: the log-likelihood ratio against the share of all words.
EVIDENCE = 25.0

#: Letter classes: 0 is no letter, 1 to 26 are a to z, other letters share the rest.
LETTERS = 64
#: Longer words are read in overlapping parts of this many letters.
LONGEST = 24


def letter_classes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of each word as classes, one word after the other, and their number by word."""
    data, at = text_bytes(pc.utf8_lower(words))
    points = np.frombuffer(data[at[0] : at[-1]].tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    lengths = pc.utf8_length(pc.utf8_lower(words)).to_numpy(zero_copy_only=False)
    classes = np.where((points >= 97) & (points <= 122), points - 96, 0)
    other = (points >= 0xC0) & ((points < 0x2000) | (points > 0x2BFF))
    classes = np.where(other, 27 + points % (LETTERS - 27), classes).astype(np.int64)
    word = np.repeat(np.arange(len(lengths)), lengths)
    return classes[classes > 0], np.bincount(word[classes > 0], minlength=len(lengths))


@cache
def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all three-letter subsequences of a word, and their weights."""
    places = np.array(list(combinations(range(length), 3)), dtype=np.int64).reshape(-1, 3).T
    return places, DECAY ** (places[2] - places[0] + 1)


def _codes(letters: np.ndarray) -> np.ndarray:
    (i, j, k), _ = _triples(letters.shape[1])
    return (letters[:, i] * LETTERS + letters[:, j]) * LETTERS + letters[:, k]


def _norms(letters: np.ndarray) -> np.ndarray:
    """Square root of the kernel of each word with itself."""
    length = letters.shape[1]
    gaps = np.arange(length)[None, :] - np.arange(length)[:, None] - 1
    reach = np.where(gaps >= 0, DECAY ** np.maximum(gaps, 0), 0.0).astype(np.float32)
    same = (letters[:, :, None] == letters[:, None, :]).astype(np.float32) * np.float32(DECAY**2)
    total = same
    for _ in range(2):
        total = same * (reach.T @ (total @ reach))
    return np.sqrt(total.sum(axis=(1, 2)))


def kernel(letters: np.ndarray, lengths: np.ndarray, tables: list[np.ndarray], places: np.ndarray | None = None) -> np.ndarray:
    """For each word, the sums of its subsequences' weights in each table, over the word's own norm.

    `places` tells where a subsequence stands in the tables, if they do not hold all of them.

    Words of fewer than three letters have none. A word of more than LONGEST letters has the largest sum of
    its parts.
    """
    out = np.zeros((len(lengths), len(tables)), dtype=np.float32)
    starts = running(lengths)[:-1]
    long = np.flatnonzero(lengths > LONGEST)
    if len(long):
        steps = [np.append(np.arange(0, lengths[i] - LONGEST, LONGEST // 2), lengths[i] - LONGEST) for i in long]
        begins = np.concatenate([starts[i] + s for i, s in zip(long, steps, strict=True)])
        parts = letters[begins[:, None] + np.arange(LONGEST)]
        sums = kernel(parts.ravel(), np.full(len(parts), LONGEST), tables, places)
        out[long] = np.maximum.reduceat(sums, running(np.array([len(s) for s in steps]))[:-1])
    for length in range(3, LONGEST + 1):
        rows = np.flatnonzero(lengths == length)
        weights = _triples(length)[1].astype(np.float32)
        step = max(1, 1_000_000 // len(weights))
        for some in (rows[i : i + step] for i in range(0, len(rows), step)):
            matrix = letters[starts[some][:, None] + np.arange(length)]
            codes = _codes(matrix) if places is None else places[_codes(matrix)]
            norms = _norms(matrix)
            for k, table in enumerate(tables):
                out[some, k] = table[codes] @ weights / norms
    return out


def _separate(features: np.ndarray, signs: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton's method. The last weight belongs to the constant 1."""
    rows = np.hstack((features, np.ones((len(features), 1))))
    ridge = np.eye(rows.shape[1]) / penalty
    ridge[-1, -1] = 1e-6
    machine = np.zeros(rows.shape[1])
    for _ in range(50):
        on = signs * (rows @ machine) < 1
        scaled = rows[on] * weights[on, None]
        better = np.linalg.solve(scaled.T @ rows[on] + ridge, scaled.T @ signs[on])
        if np.allclose(better, machine, atol=1e-7):
            break
        machine = better
    return machine


#: Example words, and how much each weighs.
Examples = dict[str, float]


class Machine:
    """A support vector machine over words, in the space that landmarks span under a power of the kernel."""

    def __init__(self, landmarks: list[str], toxic: Examples, clean: Examples, power: int):
        letters, lengths = letter_classes(pa.array(landmarks, pa.large_string()))
        bounds = running(lengths)
        fit = np.flatnonzero((lengths >= 3) & (lengths <= LONGEST))
        words = [letters[bounds[i] : bounds[i + 1]] for i in fit]
        # Tables hold the subsequences of landmarks only, after a first place for all others.
        codes = [_codes(w[None, :])[0] for w in words]
        known = np.unique(np.concatenate(codes))
        self.places = np.zeros(LETTERS**3, dtype=np.int32)
        self.places[known] = np.arange(1, len(known) + 1)
        self.tables = [
            (np.bincount(self.places[c], _triples(len(w))[1], len(known) + 1) / _norms(w[None, :])[0]).astype(np.float32)
            for c, w in zip(codes, words, strict=True)
        ]
        self.power = power
        similar = kernel(np.concatenate(words), lengths[fit], self.tables, self.places).astype(np.float64)
        values, vectors = np.linalg.eigh(similar**power)
        root = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
        examples = letter_classes(pa.array([*toxic, *clean], pa.large_string()))
        signs = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
        weights = np.array([*toxic.values(), *clean.values()], dtype=np.float64)
        machine = _separate(kernel(*examples, self.tables, self.places).astype(np.float64) ** power @ root, signs, weights, penalty=PENALTY)
        self.shares, self.constant = root @ machine[:-1], float(machine[-1])

    def score(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return kernel(letters, lengths, self.tables, self.places) ** self.power @ self.shares + self.constant


def with_gaps(word: str, seed: int = 1) -> list[str]:
    """The word with one letter put in at each of two places."""
    draw = np.random.default_rng([seed, *word.encode()])
    return [word[:i] + chr(97 + draw.integers(26)) + word[i:] for i in draw.integers(1, len(word), 2)]


class ToxicityModel:
    """The coarse machine as one table of subsequence weights, and the fine one."""

    def __init__(self, toxic: Examples, clean: Examples):
        self.constant, self.table, self.fine = -1.0, np.zeros(LETTERS**3, dtype=np.float32), None
        self._known = WordMemory(self._score_words)
        self._toxic, self._clean = toxic, clean
        if toxic and clean:  # else there is nothing to tell apart, and every text gets the same low score
            coarse = Machine([*list(toxic)[:LANDMARKS], *list(clean)[: LANDMARKS // 4]], toxic, clean, power=1)
            self.constant = coarse.constant
            self.table = (coarse.shares @ np.array(coarse.tables)).astype(np.float32)[coarse.places]

    def coarse(self, words: pa.Array) -> np.ndarray:
        return kernel(*letter_classes(words), [self.table])[:, 0] + np.float32(self.constant)

    def refine(self, alike: Examples) -> None:
        """Train the fine machine, with clean words that the coarse one finds hard."""
        if self._toxic and self._clean:
            gapped = {x: GAPPED * n for word, n in self._toxic.items() for x in with_gaps(word)}
            landmarks = [*list(self._toxic)[:LANDMARKS], *list(alike)[:LANDMARKS]]
            self.fine = Machine(landmarks, gapped | self._toxic, self._clean | alike, SHARPNESS)

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = self.coarse(words)
        unclear = scores >= UNCLEAR
        if self.fine and unclear.any():
            scores[unclear] = np.maximum(self.fine.score(*letter_classes(words.filter(pa.array(unclear)))), UNCLEAR)
        return scores, np.ones(len(words), np.int64)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Toxicity of each text from 0 to 1; 0.5 is the machine's boundary."""
        words = split_words(texts)
        plain = pc.utf8_trim(pc.utf8_lower(words.distinct), " \t\n\v\f\r.,;:!?\"'()*#$%&-|").dictionary_encode()
        values, starts, _ = self._known.find(plain.dictionary)
        scores = values[starts][plain.indices.to_numpy(zero_copy_only=False)][words.codes]
        out = np.full(len(texts), self.constant, dtype=np.float64)
        full = np.diff(words.bounds) > 0
        if full.any():
            out[full] = np.maximum.reduceat(scores, words.bounds[:-1][full])
        self._spelled(plain.dictionary, plain.indices.to_numpy(zero_copy_only=False)[words.codes], words.bounds, out)
        return 1 / (1 + np.exp(-4 * out))

    def _spelled(self, words: pa.Array, codes: np.ndarray, bounds: np.ndarray, out: np.ndarray) -> None:
        """Raise the score of texts that spell a toxic word letter by letter, with spaces between."""
        single = pc.equal(pc.utf8_length(words), 1).to_numpy(zero_copy_only=False)[codes]
        cuts = np.zeros(len(codes) + 1, dtype=bool)
        cuts[bounds] = True
        cuts[1:-1] |= single[1:] != single[:-1]
        edges = np.flatnonzero(cuts)
        runs = [(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if b - a >= 4 and single[a]]
        if runs:
            joined = pa.array(["".join(words.take(pa.array(codes[a:b])).to_pylist()) for a, b in runs], pa.large_string())
            text = np.searchsorted(bounds, [a for a, _ in runs], side="right") - 1
            np.maximum.at(out, text, self._score_words(joined)[0])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit a model on labelled documents, at most MOST_DOCUMENTS of them.

    Labels other than 0 and 1, and documents without a label, a key or a text, take no part. A key with
    both labels counts as toxic.
    """
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(label).alias("toxic"))
    chosen = marks.where("key IS NOT NULL").orderBy(F.xxhash64("key"), "key").limit(MOST_DOCUMENTS)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key").where("text IS NOT NULL")
    words = F.filter(F.split(F.lower(F.regexp_replace("text", r"[^\p{L}\s]", "")), r"\s+"), lambda w: w != "")
    pairs = texts.select("toxic", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), words).alias("before"), words.alias("word"))).alias("at"))
    places = pairs.where("length(at.word) >= 3").groupBy("at.word", "at.before").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("least"))
    counts = stored(places.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("least")).alias("c")), "toxicity-words")
    share = counts.agg(F.sum("t") / F.sum(F.col("t") + F.col("c"))).first()[0] or 0.5
    part = lambda n, p: F.when(n > 0, n * F.log(n / ((F.col("t") + F.col("c")) * p))).otherwise(0.0)
    counts = counts.withColumn("evidence", 2 * (part(F.col("t"), share) + part(F.col("c"), max(1 - share, 1e-9))))
    toxic = counts.where(F.col("t") >= 20 * F.col("c")).where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "word")
    clean = counts.where("c > 0 AND t < 4 * c")
    words = lambda rows: {r.word: float(r.n) for r in rows.collect()}
    drawn = clean.orderBy(F.xxhash64("word"), "word").select("word", F.col("c").alias("n"))
    # Both are small: toxic words come from the documents drawn above, clean ones are limited.
    model = ToxicityModel(words(toxic.select("word", F.col("t").alias("n"))), words(drawn.limit(MOST_CLEAN_WORDS)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.coarse(batch.column("word").cast(pa.large_string())).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], ["word", "n", "score"])

    rated = clean.select("word", F.col("c").alias("n")).mapInArrow(rate, "word string, n long, score double")
    model.refine(words(rated.orderBy(F.desc("score"), "word").limit(MOST_CLEAN_WORDS)))
    return model


def score_documents(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: `key`, `score` from 0 to 1, and `predicted`, 1 from a score of 0.5.

    Whole texts are read. NULL and empty texts get the model's lowest score. Repeated rows and NULL keys
    stay as they are, other columns are not read, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text")):
                scores = pa.array(shared.value.score(texts))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(start, len(texts)), scores], ["key", "score"])
                start += len(texts)

    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"key {kind}, score double")
    return scored.select(F.col("key").alias(key), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(key: str) -> Column:
    """The fifth of all documents that no model learns from, by the CRC-32 of the key as text."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(5)) == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents that are not held out, and score all documents."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_documents(docs, train(docs, labels.where(~held_out("doc_id"))))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
