"""Cases at the operators' limits: rows of empty tags, small and large sites, very short texts, long notice lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourbook.llm import licenses, line_dedup, packing


def test_share_decides_what_is_boilerplate(spark):
    def pages(host: str, count: int) -> list[tuple]:
        footer = "<p>The same footer, on three pages.</p>"
        return [(f"{host}{i}", f"https://{host}/{i}", f"<p>Page {i} of {host} speaks.</p>" + footer * (i < 3)) for i in range(count)]

    rows = [*pages("small.org", 20), *pages("large.org", 400), ("tags", "https://t.org", "<td></td>" * 100_000 + "end\n \n of it")]
    found = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "page_id string, url string, html string"))
    assert {r.host: r.n for r in found.groupBy("host").agg(F.sum("n_dropped").alias("n")).collect()} == {"small.org": 3, "large.org": 0, "t.org": 0}
    assert found.where("page_id = 'tags'").first().text == "end\nof it"
    assert line_dedup.drop_boilerplate(found.selectExpr("page_id", "host as url", "text as html").limit(0)).count() == 0


def test_short_texts_fill_their_sequences(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 3 = 0, null, 'ab cd') as text").coalesce(1)
    pieces = packing.pack_documents(docs, packing.default_tokenizer())
    lengths = [r.n for r in pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    padding = sum(4096 - n for n in lengths if n & (n - 1))
    assert padding < 0.01 * sum(lengths)


def test_notice_on_a_long_line(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    docs = spark.createDataFrame([(1, notice), (2, notice + " " * 500), (3, None)], "doc_id bigint, text string")
    found = {r.doc_id: r.notices for r in licenses.find_licenses(docs).collect()}
    assert found[1] and found[1] == found[2] and found[3] == []
