"""Search for credentials in texts, with weak evidence counted only in company.

Some patterns are proof enough: values assigned to names such as ``token``, access
key ids, long hexadecimal runs. Others occur everywhere: host addresses, mail
addresses, long mixed tokens. A credential of several parts has an identifier, a
secret and often an endpoint close together, so a weak part is reported only if
a part that completes it lies within ``SCOPE`` characters of the same text, from the
end of one to the start of the other. Finding those neighbours is a join on the cells
of the text that they touch. All work is done by
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefeed.llm.scratch import settled

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Sure kinds in order of rank: pattern, the group whose length counts, and the least length.
SURE = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))" + _VALUE, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Weak kinds, ranked after the sure ones.
WEAK = {
    "mixed": (r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,}", 0, 20),
    "account": (r"[A-Za-z0-9._-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})++", 0, 1),
    "endpoint": (r"https?://[^\s\"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])", 0, 1),
}
#: What a part is within a credential.
PARTS = {"assign": "secret", "access": "identifier", "hex": "secret", "mixed": "secret", "account": "identifier", "endpoint": "endpoint"}
_RANK = {kind: rank for rank, kind in enumerate(PARTS)}
SCOPE = 200
_SPANS = "array<struct<start:int,rank:int,end:int>>"
#: Matches placed at once; keeps the cost of a text in proportion to its matches.
BLOCK = 256


def _spans(text: Column, kind: str) -> Column:
    """Places of all matches, in characters; what lies between them comes from splitting at the pattern."""
    pattern, group, least = {**SURE, **WEAK}[kind]
    regex = F.lit(pattern)
    matches = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.char_length)
    counted = F.transform(F.regexp_extract_all(text, regex, F.lit(group)), F.char_length)
    steps = F.arrays_zip(F.transform(F.split(text, pattern), F.char_length).alias("gap"), matches.alias("size"), counted.alias("counted"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + step["gap"]
        end = begin + step["size"]
        span = F.array(F.struct(begin.alias("start"), F.lit(_RANK[kind]).alias("rank"), end.alias("end")))
        return F.struct(F.coalesce(end, begin).alias("at"), F.when(step["counted"] >= least, F.concat(done["found"], span)).otherwise(done["found"]).alias("found"))

    def placed(steps: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int")), lambda n: F.slice(steps, n * BLOCK + 1, F.lit(BLOCK)))
        length = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda all, step: all + step["gap"] + F.coalesce(step["size"], F.lit(0))))
        starts = F.aggregate(length, F.array(F.lit(0)), lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size)))
        empty = F.array().cast(_SPANS)
        spans = lambda block, start: F.aggregate(block, F.struct(start.alias("at"), empty.alias("found")), add, lambda done: done["found"])
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), spans))

    return F.when(text.rlike(pattern), F.get(F.transform(F.array(steps), placed), F.lit(0))).otherwise(F.array().cast(_SPANS))


def _written(spans: Column) -> Column:
    names = F.array(*(F.lit(kind) for kind in PARTS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def credentials(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans``: one row for each row of ``docs``.

    ``spans`` lists all reported places as ``kind:start:end`` by start, in
    characters with an exclusive end, and ``base_sha256`` is the hash of such a list
    of the sure kinds alone. Texts without credentials, and null or empty ones, have
    zeros, the hash of nothing and an empty list. Copies of a text are linked once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("size"),
        *(_spans(F.col("text"), kind).alias(kind) for kind in PARTS),
    )
    found = settled(found.select("doc_id", "text_hash", "size", *SURE, F.concat(*SURE).alias("sure"), F.concat(*WEAK).alias("weak")))
    key = ["text_hash", "size"]
    part = F.array(*(F.lit(role) for role in PARTS.values()))
    texts = found.where(F.size("weak") > 0).groupBy(*key).agg(F.first("sure").alias("sure"), F.first("weak").alias("weak"))
    spans = texts.select(*key, F.explode(F.concat("sure", "weak")).alias("span")).select(
        *key, "span", part[F.col("span.rank")].alias("part"), F.floor(F.col("span.start") / SCOPE).alias("low"), F.floor(F.col("span.end") / SCOPE).alias("high")
    )
    there = spans.withColumn("cell", F.explode(F.sequence("low", "high"))).groupBy(*key, "cell", "part").agg(
        F.min(F.greatest("span.start", F.col("cell") * SCOPE)).alias("first"), F.max(F.least("span.end", (F.col("cell") + 1) * SCOPE)).alias("last")
    )
    weak = spans.where(F.col("span.rank") >= len(SURE)).withColumn("near", F.explode(F.sequence(F.col("low") - 1, F.col("high") + 1)))
    close = F.greatest(F.col("t.first") - F.col("w.span.end"), F.col("w.span.start") - F.col("t.last")) <= SCOPE
    completes = (F.col("w.part") != F.col("t.part")) & ((F.col("w.part") == "secret") | (F.col("t.part") == "secret"))
    same = (F.col("w.text_hash") == F.col("t.text_hash")) & (F.col("w.size") == F.col("t.size")) & (F.col("w.near") == F.col("t.cell"))
    linked = weak.alias("w").join(there.alias("t"), same & close & completes, "left_semi").groupBy(*key).agg(F.collect_set("span").alias("linked"))
    return found.join(linked, key, "left").select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in SURE),
        F.sha2(_written(F.col("sure")), 256).alias("base_sha256"),
        _written(F.concat("sure", F.coalesce("linked", F.array().cast(_SPANS)))).alias("spans"),
    )
