"""Document quality by co-training two classifiers on separate views of a document.

One view is the text: which words occur. The other is the page: source, language,
length and layout, such as the shares of capitals, symbols and repeated words.
Both start from the same labelled documents. In each round, either view labels
the unlabelled documents that it is sure about, and the other view trains on
them too. "Sure" is judged on probabilities calibrated on labelled documents
that no training uses, so a view that can't see a fault doesn't call documents
good on the other's behalf. At the end both calibrated views are combined, and
the result scores every document.

Training takes place on the driver, on samples of bounded size. Scoring
reads all documents where they lie, without a shuffle.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricefeed.llm.scratch import scratch_tables
from pricefeed.llm.words import lists, mix, u64, words

#: Hashed words of the text view. The classifier uses those whose share of bad documents differs
#: from the average by a chi-square value of ``TELLING`` or more, and at most ``CHOSEN`` of them.
TERMS, TELLING, CHOSEN = 1 << 16, 16, 400
STEM = 5
#: Hashed sources and languages of the page view.
SOURCES, LANGUAGES = 64, 16
_MEASURES = 10
#: Labelled documents without which nothing is learnt.
LEAST_LABELS = 20


def text_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, as written, by their letters only and by their first letters; and the text of each.

    The first ``STEM`` bytes let inflected and compound words count together. Words may repeat.
    """
    written, plain = words(texts, lower=True), words(texts, letters=True)
    stems = replace(plain, end=np.minimum(plain.end, plain.start + STEM))
    names = [written.names(), plain.names(), mix(stems.names())]
    term = (np.concatenate(names) & u64(TERMS - 1)).astype(np.int64)
    return term, np.concatenate([written.text, plain.text, plain.text])


def page_view(texts: pa.Array, source: pa.Array, lang: pa.Array) -> np.ndarray:
    """A row of numbers for each text; nulls count as a source and a language of their own."""
    found = words(texts)
    n, offsets = len(texts), np.concatenate([found.start, [len(found.data)]])[found.first]

    def total(flag: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flag)])[offsets])

    data, size = found.data, np.maximum(np.diff(offsets), 1)
    letter = (data >= 0x80) | ((data | 0x20) >= 97) & ((data | 0x20) <= 122)
    count = np.diff(found.first)
    names, text = found.names(), found.text
    keys = np.unique(mix(names) ^ mix(text.astype(np.uint64)), return_index=True)[1]
    distinct = np.bincount(text[keys], minlength=n)
    measures = np.column_stack([
        np.log1p(np.diff(offsets)) / 5, np.log1p(count) / 5, size / np.maximum(count, 1) / 10,
        4 * total((data >= 65) & (data <= 90)) / size, 4 * total((data >= 48) & (data <= 57)) / size,
        10 * total(~letter & (data > 32) & (data != 44) & (data != 46)) / size, 20 * total(data == 10) / size,
        20 * total(data == 124) / size, distinct / np.maximum(count, 1), count == 0,
    ])
    kinds = np.zeros((n, SOURCES + LANGUAGES))
    for column, width, at in ((source, SOURCES, 0), (lang, LANGUAGES, SOURCES)):
        known = column.cast(pa.string()).fill_null("").dictionary_encode()
        values = known.dictionary.to_pylist()
        code = np.array([zlib.crc32(value.encode()) for value in values], np.int64)
        kinds[np.arange(n), at + code[known.indices.to_numpy(zero_copy_only=False)] % width] = 1
    return np.hstack([measures, kinds])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-5) -> np.ndarray:
    """Weights and, last, the intercept, by Newton's method with halved steps where the loss would rise."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], decay)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return (np.logaddexp(0, z) - y * z).mean() + (penalty * w * w).sum() / 2

    now = loss(w)
    for _ in range(30):
        p = _sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (p - y) / len(x) + penalty * w)
        while (new := loss(w - step)) > now and np.abs(step).max() > 1e-9:
            step /= 2
        w, now, before = w - step, new, now
        if before - now < 1e-7:
            break
    return w


@dataclass
class QualityModel:
    """Weights of both views, and of the combination of their scores."""

    terms: np.ndarray
    page: np.ndarray
    both: np.ndarray

    def scores(self, texts: pa.Array, source: pa.Array, lang: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of the text view and of the page view, and the combined probability that a text is good."""
        term, text = text_view(texts)
        used = self.terms[term] != 0
        pairs = np.unique(text[used] * TERMS + term[used])
        content = np.bincount(pairs // TERMS, self.terms[pairs % TERMS], len(texts)) + self.terms[-1]
        page = page_view(texts, source, lang) @ self.page[:-1] + self.page[-1]
        return content, page, _sigmoid(_combined(content, page) @ self.both[:-1] + self.both[-1])


def _combined(content: np.ndarray, page: np.ndarray) -> np.ndarray:
    """Both scores and the lower one, since a fault that one view sees is a fault."""
    return np.column_stack([content, page, np.minimum(content, page)])


def _sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` labelled and as many other documents, chosen by a hash of their id."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")).alias("good")
    )
    ids = docs.select("doc_id").where("doc_id is not null").distinct().join(known, "doc_id", "left")
    order = F.xxhash64("doc_id")
    chosen = ids.where("good is not null").orderBy(order).limit(most).union(ids.where("good is null").orderBy(order).limit(most))
    return docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")


def _features(batches):
    for batch in batches:
        term, text = text_view(batch.column("text"))
        pairs = np.unique(text * TERMS + term)
        page = page_view(batch.column("text"), batch.column("source"), batch.column("lang"))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "good": batch.column("good"),
            "terms": lists((pairs % TERMS).astype(np.int32), np.searchsorted(pairs, np.arange(batch.num_rows + 1) * TERMS)),
            "page": lists(page.reshape(-1), np.arange(batch.num_rows + 1) * page.shape[1]),
        })


def _telling_terms(labelled: DataFrame) -> np.ndarray:
    """The hashed words whose share of bad documents differs most from the average, in ascending order."""
    all_bad = labelled.agg(F.avg((F.col("good") == 0).cast("double"))).first()[0] or 0.0
    seen = labelled.select(F.explode("terms").alias("term"), (F.col("good") == 0).cast("int").alias("bad")).groupBy("term").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    expected = F.col("n") * all_bad
    telling = seen.where("n >= 3").select("term", (F.pow(F.col("bad") - expected, 2) / (expected + 1)).alias("telling")).where(F.col("telling") >= TELLING)
    return np.array(sorted(row["term"] for row in telling.orderBy(F.desc("telling"), "term").limit(CHOSEN).collect()), int)


def train(docs: DataFrame, labels: DataFrame, most: int = 10_000, rounds: int = 3, sure: float = 0.98) -> QualityModel:
    """Co-train on at most ``most`` labelled documents and as many others.

    ``labels`` has ``doc_id, quality, toxic``; good is quality 1 and not toxic,
    and with contradicting rows a document isn't good. Without both good and bad
    examples, or with fewer than :data:`LEAST_LABELS`, the model calls everything good.
    """
    with scratch_tables(docs.sparkSession) as store:
        sample = _sample(docs, labels, most).mapInArrow(_features, "doc_id long, good int, terms array<int>, page array<double>")
        sample = store(sample.withColumn("held", F.col("good").isNotNull() & (F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(4)) == 0)))
        chosen = _telling_terms(sample.where("good is not null and not held"))
        kept = F.array_intersect("terms", F.lit(chosen.tolist()).cast("array<int>"))
        rows = sample.select("doc_id", "good", "held", kept.alias("terms"), F.col("page").cast("array<float>").alias("page")).toArrow().combine_chunks().sort_by("doc_id")
    good, held = rows["good"].to_numpy(), np.flatnonzero(rows["held"].to_numpy())
    labelled = np.flatnonzero(~np.isnan(good.astype(float)))
    fit, pool = np.setdiff1d(labelled, held), np.setdiff1d(np.arange(len(good)), labelled)
    if len(labelled) < LEAST_LABELS or any(len(np.unique(good[part])) < 2 for part in (fit, held)):
        return QualityModel(np.zeros(TERMS + 1), np.zeros(_MEASURES + SOURCES + LANGUAGES + 1), np.array([0, 0, 0, 9.0]))

    terms = rows["terms"].combine_chunks()
    content = np.zeros((len(good), len(chosen)), np.float32)
    content[np.repeat(np.arange(len(good)), terms.value_lengths().to_numpy()), np.searchsorted(chosen, terms.flatten().to_numpy())] = 1
    views = [content, np.stack(rows["page"].to_numpy())]

    def calibrated(view: np.ndarray, w: np.ndarray) -> np.ndarray:
        score = view @ w[:-1] + w[-1]
        a, b = fit_logistic(score[held, None], good[held].astype(float), 1e-3)
        return _sigmoid(a * score + b)

    taught: list[dict[int, int]] = [{}, {}]
    for turn in range(rounds + 1):
        weights = []
        for view, extra in zip(views, taught):
            at = np.concatenate([fit, np.array(list(extra), int)])
            weights.append(fit_logistic(view[at], np.concatenate([good[fit], list(extra.values())]).astype(float)))
        if turn == rounds:
            break
        for mine, other in ((0, 1), (1, 0)):
            p = calibrated(views[mine], weights[mine])[pool]
            taught[other].update(zip(pool[p >= sure].tolist(), [1] * int((p >= sure).sum())))
            taught[other].update(zip(pool[p <= 1 - sure].tolist(), [0] * int((p <= 1 - sure).sum())))
    scores = _combined(*(view[held] @ w[:-1] + w[-1] for view, w in zip(views, weights)))
    table = np.zeros(TERMS + 1)
    table[chosen], table[-1] = weights[0][:-1], weights[0][-1]
    return QualityModel(table, weights[1], fit_logistic(scores, good[held].astype(float), 1e-3))


def quality(model: QualityModel) -> Column:
    """Struct of ``content`` and ``page`` (log-odds) and ``good`` (probability) for rows with text, source and lang."""
    kind = T.StructType([T.StructField(name, T.DoubleType()) for name in ("content", "page", "good")])

    @F.arrow_udf(kind)
    def scored(texts: pa.Array, source: pa.Array, lang: pa.Array) -> pa.Array:
        parts = [model.scores(texts.slice(a, 500), source.slice(a, 500), lang.slice(a, 500)) for a in range(0, len(texts), 500)]
        columns = [np.concatenate([part[k] for part in parts]) if parts else np.zeros(0) for k in range(3)]
        return pa.StructArray.from_arrays([pa.array(column, pa.float64()) for column in columns], ["content", "page", "good"])

    return scored(F.col("text").cast("string"), F.col("source").cast("string"), F.col("lang").cast("string"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, content, page, good, kept`` for every row of ``docs``; empty and null texts are scored too."""
    scored = docs.select("doc_id", quality(train(docs, labels)).alias("score"))
    return scored.select("doc_id", "score.*", (F.col("score.good") >= 0.5).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are more likely good than not."""
    return docs.where(quality(train(docs, labels))["good"] >= 0.5)
