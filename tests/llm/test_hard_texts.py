"""Texts that are hard on patterns: very many marks, parts, lines and matches. All are made up for the test."""

import time

from pyspark.sql import functions as F

from pricefeed.llm import decontamination
from pricefeed.llm.credentials import credentials
from pricefeed.llm.licences import file_licences
from pricefeed.llm.quotations import conversations_from_quotes


def seconds(run):
    start = time.perf_counter()
    run()
    return time.perf_counter() - start


def test_marks_and_parts_without_end(spark):
    mails = spark.createDataFrame([(1, 1, ">" * 20_000 + " deep"), (1, 2, "plain")], "thread long, message long, text string")
    assert {row.message: row.own_text for row in conversations_from_quotes(mails).collect()} == {1: "", 2: "plain"}
    address = "a@b" + ".c" * 20_000
    found = credentials(spark.createDataFrame([(1, f"{address} password=abcdefghijkl")], "doc_id long, text string")).first()
    assert found.spans == f"account:0:{len(address)},assign:{len(address) + 1}:{len(address) + 22}"


def test_many_matches_keep_their_places(spark):
    text = " ".join(f"é token={n:012d}" for n in range(3_000))
    found = credentials(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.n_assign == 3_000
    assert found.spans.split(",")[2_999] == f"assign:{2_999 * 21 + 2}:{2_999 * 21 + 20}"


def test_time_grows_with_the_text(spark):
    docs = lambda n: spark.createDataFrame([(1, "x a@b.example\n" * n)], "doc_id long, text string")
    mails = lambda n: spark.createDataFrame([(1, 1, "> a\nb\n" * n)], "thread long, message long, text string")
    files = lambda n: spark.createDataFrame([(1, "a/LICENSE", "permission is hereby granted " + " ".join(f"w{k}" for k in range(n)))], "file_id long, path string, text string")
    for table, run in ((docs, credentials), (mails, conversations_from_quotes), (files, file_licences)):
        run(table(10)).count()
        short, long = (seconds(lambda: run(table(n)).collect()) for n in (10_000, 40_000))
        assert long < 6 * short + 2


def test_latent_terms_know_the_words_of_every_document(spark):
    word = F.when(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0, 3).otherwise(5)
    encoded = spark.range(50_001).withColumnRenamed("id", "doc_id").withColumn("words", F.array(word))
    latent = decontamination.latent_terms(encoded)
    assert abs(latent[3]).max() > 0 and abs(latent[5]).max() > 0
