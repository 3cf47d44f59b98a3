"""Lines in scripts without spaces between words; the texts are made up."""

from sluice.llm import boilerplate


def test_long_lines_without_spaces(spark):
    shared = ["版权所有未经许可不得转载", "このサイトはクッキーを使用しています。", "เว็บไซต์นี้ใช้คุกกี้เพื่อประสบการณ์ที่ดี"]
    short = ["首页", "ホーム", "หน้าแรก", "https://example.org/a/long/path"]
    rows = [(i, "\n".join([*shared, *short, f"第{i}篇文章的正文内容在这里"]), f"site{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in boilerplate.without_boilerplate(docs).collect()}
    assert got == {i: ("\n".join([*short, f"第{i}篇文章的正文内容在这里"]), 3) for i in range(12)}
