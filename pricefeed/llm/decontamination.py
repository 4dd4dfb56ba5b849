"""Search for benchmark items in documents, reworded ones too, by latent semantics.

Texts are cut into passages of two blocks of words. A passage is its TF-IDF vector
over hashed terms, and a randomised singular value decomposition over all
passages of the corpus gives few latent dimensions: one pass multiplies the
matrix by random directions and back, a second one measures the directions
found. Both sum small matrices over the tasks. Scaled by the singular values,
the cosine of two passages then tells how much wording they share.

Each passage is held against every passage of the items. Close pairs are checked
on the words: the longest common subsequence of the item and the text around the
passage, and that of the item's ending, where questions have their answer.

Beside that, runs of words that a document has verbatim are looked up by their
fingerprints, digits and signs included. They need no ending: a copied question
is enough. Short items, which a passage's vector hardly shows, are found so as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.scratch import scratch_tables, settled, small_side
from pricefeed.llm.words import Words, chain, lists, sliced, words

#: Words of a block, hashed terms, latent dimensions, items that are searched in one pass.
BLOCK, TERMS, LATENT, ITEMS = 12, 1 << 14, 64, 4096
#: Cosine from which words are compared; reworded items with fewer words can't be told from chance.
CLOSE, LEAST_WORDS = 0.5, 5
#: Words of a verbatim run that is proof enough, and of the shortest item that is looked up; characters count half.
RUN, LEAST_RUN = 13, 3
#: Words at the end of an item that count as its answer.
ANSWER = 8


def _encoded(column: str) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words(batch.column("text"), letters=True)
        return pa.record_batch({column: batch.column(column), "words": lists(found.names().astype(np.uint32).view(np.int32), found.first)})

    return rows


def _asked(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = _encoded("item_id")(batch)
    return pa.record_batch({"item_id": found.column("item_id"), "text": batch.column("text"), "words": found.column("words")})


def _blocks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, where each text's begin, terms by block (``TERMS`` fills up the last ones), each text's first block."""
    lengths = batch.column("words").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = batch.column("words").flatten().to_numpy(zero_copy_only=False)
    first = np.concatenate([[0], np.cumsum(lengths)])
    blocks = np.concatenate([[0], np.cumsum(-(-lengths // BLOCK))])
    terms = np.full(blocks[-1] * BLOCK, TERMS, np.int64)
    terms[np.arange(len(values)) + np.repeat(blocks[:-1] * BLOCK - first[:-1], lengths)] = values & (TERMS - 1)
    return values, first, terms.reshape(-1, BLOCK), blocks


def _pieces(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def _summed(encoded: DataFrame, shape: tuple[int, ...], add: Callable[[np.ndarray, np.ndarray], None]) -> np.ndarray:
    """Sum over all tasks of what ``add(total, terms by block)`` adds; of one size at any input."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for piece in _pieces(batches):
            terms = _blocks(piece)[2]
            if len(terms):
                add(total, terms)
        yield pa.record_batch({"total": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    parts = encoded.select("words").mapInArrow(run, "total binary").rdd.map(lambda row: np.frombuffer(row[0], np.float32))
    if parts.getNumPartitions() == 0:
        return np.zeros(shape)
    return parts.treeReduce(np.add, 3).reshape(shape).astype(float)


def latent_terms(encoded: DataFrame, seed: int = 7) -> np.ndarray:
    """A row of latent coordinates for each term; those of a passage are the sum over its words.

    Term weights and directions are fitted on all documents.
    """

    def count(total: np.ndarray, terms: np.ndarray) -> None:
        total[: TERMS + 1] += np.bincount(terms.reshape(-1), minlength=TERMS + 1)
        total[-1] += len(terms)

    counts = _summed(encoded, (TERMS + 2,), count)
    idf = np.log((1 + counts[-1]) / (1 + np.minimum(counts[:TERMS], counts[-1])))
    random = np.random.default_rng(seed).standard_normal((TERMS, LATENT))

    def weighted(directions: np.ndarray) -> np.ndarray:
        return np.vstack([idf[:, None] * directions, np.zeros((1, LATENT))]).astype(np.float32)

    start = weighted(random)

    def there_and_back(total: np.ndarray, terms: np.ndarray) -> None:
        image = start[terms].sum(axis=1)
        flat = terms.reshape(-1).astype(np.uint16)
        order = np.argsort(flat, kind="stable")
        begins = np.flatnonzero(np.diff(flat[order], prepend=-1))
        total[flat[order][begins]] += np.add.reduceat(image[order // BLOCK], begins, axis=0)

    basis, _ = np.linalg.qr(idf[:, None] * _summed(encoded, (TERMS + 1, LATENT), there_and_back)[:TERMS])
    measured = weighted(basis)

    def gram(total: np.ndarray, terms: np.ndarray) -> None:
        image = measured[terms].sum(axis=1)
        total += image.T @ image

    squares, turn = np.linalg.eigh(_summed(encoded, (LATENT, LATENT), gram))
    scale = np.where(squares > 1e-6 * max(squares.max(), 1e-30), 1 / np.sqrt(np.maximum(squares, 1e-30)), 0)
    return weighted(basis @ (turn * scale) * np.sqrt(1 + counts[-1]))


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence; all places of ``item`` are handled as bits of one number."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    open_ = full
    for word in text:
        hit = open_ & places.get(word, 0)
        if hit:
            open_ = ((open_ + hit) | (open_ - hit)) & full
    return len(item) - open_.bit_count()


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _search(latent: np.ndarray, items: list[tuple[int, list[int]]]):
    """Matches of ``items`` (id and words) in encoded documents."""
    passages = [(n, at) for n, (_, item) in enumerate(items) for at in range(0, max(1, len(item) - BLOCK), BLOCK)]
    sides = _unit(np.stack([latent[np.array(items[n][1][at : at + 2 * BLOCK]) & (TERMS - 1)].sum(axis=0) for n, at in passages])).T.astype(np.float32)
    texts = np.full((len(passages), 2 * BLOCK), -1, np.int64)
    for k, (n, at) in enumerate(passages):
        part = items[n][1][at : at + 2 * BLOCK]
        texts[k, : len(part)] = part
    needed = (texts >= 0).sum(axis=1) / 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches, 200):
            values, first, terms, blocks = _blocks(piece)
            if not len(terms):
                continue
            single = latent[terms].sum(axis=1)
            owner = np.repeat(np.arange(piece.num_rows), np.diff(blocks))
            image = single.copy()
            image[:-1] += single[1:] * (owner[:-1] == owner[1:])[:, None]
            near, which = np.nonzero(_unit(image) @ sides >= CLOSE)
            start = (near - blocks[owner[near]]) * BLOCK + first[owner[near]]
            found = []
            wide = np.append(values.astype(np.int64) & 0xFFFFFFFF, np.full(2 * BLOCK, -2))
            for a in range(0, len(near), 20_000):
                part = slice(a, a + 20_000)
                there = wide[start[part, None] + np.arange(2 * BLOCK)]
                shared = (texts[which[part]][:, :, None] == there[:, None, :]).any(axis=2).sum(axis=1)
                for k in np.flatnonzero(shared >= needed[which[part]]) + a:
                    n, at = passages[which[k]]
                    item, doc = items[n][1], owner[near[k]]
                    low, high = max(first[doc], start[k] - at - BLOCK), min(first[doc + 1], start[k] - at + len(item) + BLOCK)
                    around = wide[low:high].tolist()
                    share = common_subsequence(item, around) / len(item)
                    answer = common_subsequence(item[-ANSWER:], around) / len(item[-ANSWER:])
                    found.append((doc, items[n][0], int(low - first[doc]), share, answer))
            if found:
                doc, item, low, share, answer = zip(*found)
                yield pa.record_batch({
                    "doc_id": piece.column("doc_id").take(pa.array(doc, pa.int64())), "item_id": pa.array(item, pa.int64()),
                    "near_word": pa.array(low, pa.int64()), "shared": pa.array(share, pa.float64()), "answer_shared": pa.array(answer, pa.float64()),
                })

    return run


def _run_names(names: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the rising ``lengths`` a fingerprint of the run of so many words from every word on."""
    size = 1
    for length in lengths:
        while 2 * size <= length:
            names = chain(names[:-size], names[size:])
            size *= 2
        rest = length - size
        yield length, chain(names[: max(0, len(names) - rest)], names[rest:])


def _owners(found: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(found.first, at, "right") - 1


def _copies(items: list[tuple[int, str, list[int]]]) -> Callable[[pa.RecordBatch], pa.RecordBatch | None]:
    """Matches of ``items`` (id, text and words of letters) that have a run of words verbatim."""
    asked = words(pa.array([text for _, text, _ in items], pa.string()), exact=True)
    count = np.diff(asked.first)
    wide = np.bincount(asked.text, asked.data[asked.start] >= 0xE0, len(items)) * 2 > count
    length = np.where(count < LEAST_RUN * (1 + wide), 0, np.minimum(count, RUN * (1 + wide)))
    known = []
    for size, runs in _run_names(asked.names(), sorted({*length.tolist()} - {0})):
        at = np.arange(len(runs))
        at = at[(length[_owners(asked, at)] == size) & (at + size <= asked.first[_owners(asked, at) + 1])]
        order = np.argsort(runs[at], kind="stable")
        marked = np.zeros(1 << 20, bool)
        marked[runs[at] & np.uint64(len(marked) - 1)] = True
        known.append((size, runs[at][order], _owners(asked, at)[order], marked))

    def search(text: Words) -> np.ndarray:
        """Document, item and first word of each match."""
        found = [np.zeros((0, 3), np.int64)]
        for (_, runs), (size, keys, owner, marked) in zip(_run_names(text.names(), [size for size, *_ in known]), known):
            at = np.flatnonzero(marked[runs & np.uint64(len(marked) - 1)])
            at = at[at + size <= text.first[_owners(text, at) + 1]]
            low, high = np.searchsorted(keys, runs[at]), np.searchsorted(keys, runs[at], "right")
            times = high - low
            which = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low, times)
            found.append(np.stack([np.repeat(_owners(text, at), times), owner[which], np.repeat(at, times)], axis=1))
        found = np.concatenate(found)
        return found[np.unique(found[:, :2], axis=0, return_index=True)[1]]

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        hits = search(words(batch.column("text"), exact=True))
        if not len(hits):
            return None
        batch = batch.take(pa.array(np.unique(hits[:, 0])))
        text, letters = words(batch.column("text"), exact=True), words(batch.column("text"), letters=True)
        names, found = letters.names().astype(np.uint32), []
        for doc, which, at in search(text).tolist():
            item, near = items[which][2], int(np.searchsorted(letters.start, text.start[at]))
            low, high = max(letters.first[doc], near - len(item) - BLOCK), min(letters.first[doc + 1], near + len(item) + BLOCK)
            around = names[low:high].tolist()
            shares = [common_subsequence(part, around) / len(part) if part else 1.0 for part in (item, item[-ANSWER:])]
            found.append((doc, items[which][0], int(low - letters.first[doc]), *shares))
        doc, *rest = zip(*found)
        return pa.record_batch([batch.column("doc_id").take(pa.array(doc)), *map(pa.array, rest)], ["doc_id", "item_id", "near_word", "shared", "answer_shared"])

    return rows


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, least_shared: float = 0.6, least_answer: float = 0.75, surely_shared: float = 0.8
) -> DataFrame:
    """``doc_id, item_id, near_word, shared, answer_shared``: benchmark items that documents contain.

    ``shared`` is the part of the item's words that the text has in the same order
    within about the item's length from word ``near_word``, and ``answer_shared``
    the same for the item's last words; both count letters only, in either case. An item
    matches with ``least_shared`` and ``least_answer``, with ``surely_shared`` alone, or
    with ``RUN`` words verbatim, where digits and signs count too. Items of fewer words
    must be there as a whole. Those below ``LEAST_RUN`` words, null ids and null
    texts match nothing. One row for each document and item.
    """
    with scratch_tables(docs.sparkSession) as store:
        texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        encoded = store(texts.mapInArrow(sliced(_encoded("doc_id")), "doc_id long, words array<int>"))
        asked = benchmark.where("item_id is not null").where("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
        asked = store(asked.mapInArrow(sliced(_asked), "item_id long, text string, words array<int>").distinct())
        columns = "doc_id long, item_id long, near_word long, shared double, answer_shared double"
        found = copied = docs.sparkSession.createDataFrame([], columns)
        latent, after = None, None
        while items := (asked if after is None else asked.where(F.col("item_id") > after)).orderBy("item_id").limit(ITEMS).collect():
            after = items[-1].item_id
            known = [(row.item_id, row.text, [word & 0xFFFFFFFF for word in row.words]) for row in items]
            copied = copied.union(texts.mapInArrow(sliced(_copies(known)), columns))
            if long := [(item, found_words) for item, _, found_words in known if len(found_words) >= LEAST_WORDS]:
                latent = latent_terms(encoded) if latent is None else latent
                found = found.union(encoded.mapInArrow(_search(latent, long), columns))
        alike = f"shared >= {least_shared} and answer_shared >= {least_answer} or shared >= {surely_shared}"
        found = found.where(alike).union(copied)
        best = F.max_by(F.struct("near_word", "shared", "answer_shared"), F.struct("shared", "answer_shared", -F.col("near_word"))).alias("best")
        return settled(found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item of ``benchmark``."""
    found = small_side(benchmark_matches(docs, benchmark).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
