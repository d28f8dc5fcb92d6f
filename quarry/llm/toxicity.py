"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents supplies the examples. Every text becomes
a unit vector of two parts. One is the TF-IDF vector of all its words, so a text
always finds the examples it resembles. The other gives extra weight to terms
that set toxic examples apart: whole words and word beginnings, so that inflected
and compounded insults count too, plus one background component that all texts
share, which places texts without telling terms next to each other. Document
frequencies are counted over the whole corpus. The nearest examples by exact
cosine vote, the closer the stronger, so that a copy of an example outvotes
examples that are only written in the same language.

The words of the examples are the only broadcast data; ``MAX_EXAMPLES`` bounds
them. Their index is built once, as flat arrays, and read from shared storage. Each
text is read once for its terms. Votes become chances by a curve fitted on examples that
are scored without themselves.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import word_hashes
from quarry.session import materialize
from quarry.sources.tables import load

# Labelled rows that are used at most; the smallest hashes of their ids decide.
MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000
# A telling term occurs in at least this many toxic examples of different
# wording and this many times (in logarithm) more often there than elsewhere.
# A term below the share counts too if chance explains it with a probability
# (in logarithm) of at most -MIN_SURPRISE.
MIN_TOXIC = 4
MIN_TOXIC_SHARE = 0.01
MIN_LOG_ODDS = 3.0
MIN_SURPRISE = 18.0
NEIGHBOURS = 15
# Examples that the votes are calibrated on, and nearest examples that are named.
CALIBRATION = 2_000
EVIDENCE = 3
# Texts compared at a time, and the most common terms, which are multiplied as a dense matrix.
BLOCK = 64
COMMON = 256
# Weight of the component that all documents share, relative to a rare term's.
BACKGROUND = 0.7
# Share of the telling terms and the background in a cosine; the rest is for all words.
TELLING = 0.7
TOXIC = 0.5

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)


def text_words(text: str | None) -> Counter:
    return Counter(WORD.findall(text.lower())) if text else Counter()


def with_beginnings(words: dict[str, int]) -> Counter:
    """How often each word and each word beginning (marked ``*``) occurs."""
    terms = Counter(words)
    for length in PREFIXES:
        for word, n in words.items():
            if len(word) > length:
                terms[word[:length] + "*"] += n
    return terms


def telling_terms(examples: DataFrame, text_col: str = "text", label_col: str = "toxic") -> list[str]:
    """Terms that mark toxic examples, at most ``MAX_TERMS``, strongest first.

    Near copies of one toxic text would make its chance words look telling,
    so a term counts once per wording, recognised by the text's smallest word
    hash. Empty if no class has examples.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(terms: list[str], wordings: list[int | None], counts: list[int]) -> pa.RecordBatch:
            columns = [pa.array(terms, pa.string()), pa.array(wordings, pa.int64()), pa.array(counts, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["term", "wording", "clean"])

        clean: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                terms = list(with_beginnings(text_words(text)))
                if toxic and terms:
                    yield rows(terms, [int(word_hashes([t.encode() for t in terms]).min() >> np.uint64(1))] * len(terms), [0] * len(terms))
                elif not toxic:
                    clean.update(terms)
        yield rows(list(clean), [None] * len(clean), list(clean.values()))

    labelled = examples.select(text_col, label_col)
    sizes = {row[label_col]: row["count"] for row in labelled.groupBy(label_col).count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    # Chernoff's bound for so many toxic ones among the examples with the term.
    share, both = (toxic + 0.5) / (toxic + clean + 1.0), F.col("toxic") + F.col("clean")
    surprise = F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))
    ).otherwise(0.0)
    found = (
        labelled.mapInArrow(count, "term string, wording long, clean long")
        .groupBy("term")
        .agg(F.count_distinct("wording").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= MIN_TOXIC) & ((F.col("toxic") >= MIN_TOXIC_SHARE * toxic) | (surprise >= MIN_SURPRISE)))
        .select("term", odds.alias("odds"))
        .where(F.col("odds") >= MIN_LOG_ODDS)
        .orderBy(F.desc("odds"), "term")
        .limit(MAX_TERMS)
    )
    return [row["term"] for row in found.collect()]


def example_words(examples: DataFrame, text_col: str = "text") -> list[str]:
    """Every word of the examples once, in order."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[str] = set()
        for batch in batches:
            for text in batch.column(0):
                found.update(text_words(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string())], names=["word"])

    return sorted(examples.select(text_col).mapInArrow(words, "word string").distinct().toArrow()["word"].to_pylist())


def term_places(terms: tuple[list[str], list[str]]) -> tuple[dict[str, int], dict[str, int], set[str]]:
    """The numbers of the words and of the telling terms, which follow them, and
    the letters a telling term can begin with."""
    words, telling = terms
    marks = {term: len(words) + i for i, term in enumerate(telling)}
    return {word: i for i, word in enumerate(words)}, marks, {term.rstrip("*")[: PREFIXES[0]] for term in telling}


@lru_cache(maxsize=1)
def places_in_worker(terms: Broadcast) -> tuple[dict[str, int], dict[str, int], set[str]]:
    """``term_places`` of the broadcast terms, once per Python worker."""
    return term_places(terms.value)


def term_counts(documents: DataFrame, terms, text_col: str = "text") -> DataFrame:
    """``documents`` with the text replaced by ``term_ids`` and ``term_n``, which
    of the broadcast ``terms`` it holds, ascending, and how often, and by
    ``other``, the squared length of its remaining words' frequencies."""
    kept = [c for c in documents.columns if c != text_col]
    lists = [F.array(F.lit(0)).alias("term_ids"), F.array(F.lit(0)).alias("term_n")]
    schema = documents.select(*kept, *lists, F.lit(0.0).alias("other")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, marks, heads = places_in_worker(terms)
        for batch in batches:
            ids, counts, others = [], [], []
            for text in batch.column(len(kept)):
                words = text_words(text.as_py())
                held = np.array([places.get(w, -1) for w in words], dtype=np.int32)
                n = np.array(list(words.values()), dtype=np.int32)
                marked = with_beginnings({w: k for w, k in words.items() if w[: PREFIXES[0]] in heads})
                told = sorted((marks[t], k) for t, k in marked.items() if t in marks)
                known = np.flatnonzero(held >= 0)
                known = known[np.argsort(held[known])]
                ids.append(np.append(held[known], [i for i, _ in told]).astype(np.int32))
                counts.append(np.append(n[known], [k for _, k in told]).astype(np.int32))
                others.append(float(((1 + np.log(np.sort(n[held < 0]))) ** 2).sum()))
            columns = [pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32())), pa.array(others, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], names=schema.names)

    return documents.select(*kept, text_col).mapInArrow(count, schema)


def list_slices(column: pa.Array) -> list[np.ndarray]:
    """The lists of an Arrow column without NULLs, as views of one numpy array."""
    bounds = column.offsets.to_numpy()
    values = column.values.to_numpy()
    return [values[a:b] for a, b in zip(bounds, bounds[1:])]


def term_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """How many texts hold each of ``size`` terms; every task sends one sum per term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    held = counted.select("term_ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(size)
    frequency[held["term"].to_numpy()] = held["n"].to_numpy()
    return frequency


class ExampleIndex:
    """The examples' vectors as an inverted index in flat arrays; the most common
    terms are also multiplied as a dense matrix. ``examples`` has the columns of
    ``term_counts`` and ``toxic``; the first ``words`` of ``idf`` are words, the
    others telling terms. ``curve`` turns votes into chances."""

    def __init__(self, idf: np.ndarray, words: int, examples: pa.RecordBatch):
        self.idf, self.words, self.curve = idf, words, (1.0, 0.0)
        self.rarest = float(idf.max(initial=1.0))
        self.toxic = examples["toxic"].to_numpy().astype(float)
        self.names = examples.column(0)
        vectors = self.vectors(examples)
        ids = np.concatenate([np.zeros(0, dtype=np.int32), *(i.astype(np.int32) for i, _ in vectors)])
        order = np.argsort(ids, kind="stable")
        rows = np.repeat(np.arange(len(vectors), dtype=np.min_scalar_type(len(vectors))), [len(i) for i, _ in vectors])
        self.rows = rows[order]
        self.weights = np.concatenate([np.zeros(0, dtype=np.float32), *(w.astype(np.float32) for _, w in vectors)])[order]
        self.starts = np.searchsorted(ids[order], np.arange(len(idf) + 2)).astype(np.int32)
        common = np.argsort(-np.diff(self.starts), kind="stable")[:COMMON]
        self.slots = np.full(len(idf) + 1, -1, dtype=np.int16)
        self.slots[common] = np.arange(len(common))

    @cached_property
    def dense(self) -> np.ndarray:
        common = np.flatnonzero(self.slots >= 0)
        dense = np.zeros((len(common), len(self.toxic)), dtype=np.float32)
        for slot, a, b in zip(self.slots[common], self.starts[common], self.starts[common + 1]):
            dense[slot, self.rows[a:b]] = self.weights[a:b]
        return dense

    def vectors(self, texts: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
        """Terms and weights of each text's unit vector. Words that no example
        holds count as the rarest; the last term is the background."""
        found = []
        for ids, counts, other in zip(list_slices(texts["term_ids"]), list_slices(texts["term_n"]), texts["other"].to_pylist()):
            weights = (1 + np.log(counts)) * self.idf[ids]
            split = np.searchsorted(ids, self.words)
            plain, telling = weights[:split], np.append(weights[split:], BACKGROUND * self.rarest)
            length = (plain @ plain + other * self.rarest**2) ** 0.5 or 1.0
            parts = [plain * ((1 - TELLING) ** 0.5 / length), telling * (TELLING / (telling @ telling)) ** 0.5]
            found.append((np.append(ids, np.int32(len(self.idf))), np.concatenate(parts)))
        return found

    def cosines(self, texts: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Each text's cosines with all examples."""
        vectors = self.vectors(texts)
        for first in range(0, len(vectors), BLOCK):
            block = vectors[first : first + BLOCK]
            # Always the same shape, so that equal texts get equal sums.
            common = np.zeros((BLOCK, len(self.dense)), dtype=np.float32)
            for i, (ids, weights) in enumerate(block):
                slots = self.slots[ids]
                common[i, slots[slots >= 0]] = weights[slots >= 0]
            for (ids, weights), cosines in zip(block, common @ self.dense):
                rare = self.slots[ids] < 0
                starts, ends = self.starts[ids[rare]], self.starts[ids[rare] + 1]
                if len(starts):
                    spans = [slice(a, b) for a, b in zip(starts.tolist(), ends.tolist())]
                    products = np.concatenate([self.weights[s] for s in spans]) * np.repeat(weights[rare], ends - starts)
                    cosines = cosines + np.bincount(np.concatenate([self.rows[s] for s in spans]), products, len(self.toxic))
                yield cosines

    def votes(self, texts: pa.RecordBatch, own: np.ndarray | None = None) -> Iterator[tuple[float, np.ndarray]]:
        """For each text, the share of toxic votes among its nearest examples and
        the places of the very nearest. One neutral vote keeps shares off 0 and 1,
        and equally near examples share the last votes. ``own`` gives the place
        of each text among the examples, which then has no vote."""
        k = min(NEIGHBOURS, len(self.toxic))
        for i, cosines in enumerate(self.cosines(texts)):
            if own is not None:
                cosines[own[i]] = -1
            last = np.partition(cosines, -k)[-k]
            near = np.flatnonzero(cosines > last - 1e-5)
            tied = cosines[near] < last + 1e-5
            close = np.clip(np.round(cosines[near], 5), 0, 1.0)
            votes = np.where(tied, (k - (~tied).sum()) / tied.sum(), 1.0) * (close / (1.05 - close)) ** 3
            nearest = near[np.lexsort((near, -close))[:EVIDENCE]]
            yield float((0.1 + votes @ self.toxic[near]) / (1 + votes.sum())), nearest

    def chances(self, shares: np.ndarray) -> np.ndarray:
        slope, offset = self.curve
        return 1 / (1 + np.exp(-(slope * np.log(shares / (1 - shares)) + offset)))

    def calibrate(self, texts: pa.RecordBatch, own: np.ndarray) -> None:
        """Fit ``curve``, a logistic one, to examples scored without themselves."""
        toxic = self.toxic[own]
        if not 0 < toxic.sum() < len(toxic):
            return
        shares = np.array([share for share, _ in self.votes(texts, own)])
        x = np.column_stack([np.log(shares / (1 - shares)), np.ones(len(shares))])
        # Slightly softened labels keep the curve finite where the classes are apart.
        wanted, curve = np.where(toxic == 1, 0.99, 0.01), np.array([1.0, 0.0])
        for _ in range(50):
            chance = 1 / (1 + np.exp(-x @ curve))
            slopes = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2)
            curve = curve - np.clip(np.linalg.solve(slopes, x.T @ (chance - wanted) + 0.1 * (curve - [1.0, 0.0])), -1, 1)
        self.curve = max(float(curve[0]), 0.1), float(curve[1])


@lru_cache(maxsize=1)
def stored_index(files: tuple[str, ...]) -> ExampleIndex | None:
    """The index that ``files`` in shared storage hold, once per Python worker;
    None if there were no examples."""
    for path in files:
        store, name = fs.FileSystem.from_uri(path)
        table = parquet.read_table(name, filesystem=store)
        if table.num_rows:
            return pickle.loads(table["index"][0].as_buffer())
    return None


def score_toxicity(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher: likelier toxic) and ``evidence`` (the
    ids of the nearest examples, closest first) per document.

    ``labels`` holds ``id_col`` and ``toxic`` (0 or 1; NULL rows are unused)
    of the documents to learn from. Scores depend on the text alone: equal
    texts score alike, and NULL or empty ones score like the average example
    without telling terms. Without any usable label every score is 0.1.
    """
    context = documents.sparkSession.sparkContext
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64(id_col), "toxic")
        .limit(max_examples)
    )
    texts = documents.select(id_col, text_col)
    examples = materialize(texts.join(F.broadcast(chosen), id_col).select(id_col, text_col, "toxic"), "examples")
    words, telling = example_words(examples, text_col), telling_terms(examples, text_col)
    terms = context.broadcast((words, telling))

    counted = materialize(term_counts(texts, terms, text_col), "terms")
    frequency = term_frequencies(counted, len(words) + len(telling))
    idf = np.log((counted.count() + 1) / (frequency + 1)) + 1

    known_words = len(words)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if any(batch.num_rows for batch in held):
            batch = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            built = ExampleIndex(idf, known_words, batch)
            built.calibrate(batch.slice(0, CALIBRATION), np.arange(min(CALIBRATION, batch.num_rows)))
            built.__dict__.pop("dense", None)  # made again in each worker rather than sent
            yield pa.RecordBatch.from_pydict({"index": [pickle.dumps(built)]})

    # One task for the bounded set of examples; its index goes through shared storage, not through the driver.
    labelled = term_counts(examples, terms, text_col).repartition(1).sortWithinPartitions(F.xxhash64(id_col), "toxic")
    files = materialize(labelled.mapInArrow(build, "index binary"), "index").inputFiles()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places_in_worker.cache_clear()  # the dictionary of words is not needed any more
        known = stored_index(tuple(files))
        for batch in batches:
            if known:
                shares, nearest = zip(*known.votes(batch)) if batch.num_rows else ((), ())
                scores = known.chances(np.array(shares, dtype=float))
            else:
                scores, nearest = np.full(batch.num_rows, 0.1), [np.zeros(0, dtype=np.int64)] * batch.num_rows
            ends = np.cumsum([0, *map(len, nearest)])
            named = (known.names if known else batch.column(0)).take(pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *nearest])))
            evidence = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), named)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), evidence], names=[id_col, "score", "evidence"])

    schema = counted.select(id_col, F.lit(0.0).alias("score"), F.array(id_col).alias("evidence")).schema
    return counted.select(id_col, "term_ids", "term_n", "other").mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    ``held_out`` marks the last fifth, by a checksum of the id, on which the
    scores can be judged; ``predicted`` is 1 from a score of 0.5.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = load(spark, base_dir, "labels").where(~held_out)
    scored = score_toxicity(load(spark, base_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")
