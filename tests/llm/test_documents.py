"""Page text, chat repair, and the stages from documents to token ids.  All pages and turns are made up for the tests."""

from __future__ import annotations

import os
from itertools import product

from pyspark.sql import functions as F

import corpus_pipeline
from prefpairs.llm import chat, html_text

TURNS = "conv_id long, turn long, role string, text string, part string"
WORDS = "The ferry leaves at noon and the island is quiet until the evening boats come back. "


def page(i, body):
    return (f"<html><head><title>x</title><style>p{{}}</style></head><body><nav><ul><li><a href=/a>Home</a></li>"
            f"<li><a href=/b>News</a></li></ul></nav><div class='ad'>Buy now {i}</div><article>{body}</article>"
            f"<footer>&copy; someone</footer></body></html>")


def test_article_text(spark):
    rows = [(i, "u", page(i, f"<h1>Title {i}</h1><p>{WORDS * (i % 7 + 1)}")) for i in range(200)]
    rows += [(900, "u", page(0, f"<h1>A&amp;B</h1><p>one\n <b>t</b>wo<br>three<p>{WORDS}<script>no()</script>")),
             (901, None, None), (902, "u", ""), (903, "u", "<div"), (904, "u", page(1, f"<p>{WORDS * 5000}</p>"))]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r.page_id: r for r in html_text.extract_text(frame).collect()}
    assert text[5].text == f"Title 5 {WORDS * 6}".strip()
    assert text[900].text == f"A&B one two three {WORDS}".strip()
    assert (text[901].text, text[901].n_chars, text[902].text) == ("", 0, "")
    assert text[904].n_chars == len(WORDS) * 5000 - 1
    assert html_text.extract_text(frame.limit(0)).count() == 0


def test_articles_without_marks_and_comments_inside_articles(spark):
    articles = [f"<h1>Title {i}</h1>" + f"<p>{WORDS * (i % 7 + 1)}</p>" * (i % 4 + 1) for i in range(200)]
    marked = [(i, "u", page(i, body)) for i, body in enumerate(articles)]
    comments = f"<div class='comments'><div><p>I was there, {WORDS * 3}</p></div></div>"
    text = f"Title 9 {WORDS * 3}{WORDS * 3}".strip()
    plain = page(9, articles[9]).replace("article>", "div>")
    odd = [(900, plain), (901, page(9, articles[9] + comments)), (902, plain.replace("p>", "div>")),
           (903, page(9, f"<header><h1>Title 9</h1></header><p>{WORDS * 3}</p><p>{WORDS * 3}</p>")),
           (904, plain.replace("<p>", "<br>").replace("</p>", "")),
           (905, page(9, articles[9]).replace("article>", "b>"))]
    for rows in (marked, []):  # without marked pages there is nothing to learn from
        frame = spark.createDataFrame([*rows, *((i, "u", html) for i, html in odd if rows or "article>" not in html)],
                                      "page_id long, url string, html string")
        found = {r.page_id: r.text for r in html_text.extract_text(frame).where("page_id >= 900").collect()}
        assert found == dict.fromkeys(found, text) and len(found) >= 4


def test_open_heads_and_formulas_hide_no_text():
    def text(html):
        nodes = html_text.read_blocks(html)
        return html_text.joined_text(nodes, html_text.np.ones(len(nodes), bool))
    head = "<html><head><meta charset=utf-8><title>x</title><style>p{}</style>"
    for body in ("<body><p>one</p>two", "<p>one</p>two", "<span>one</span> two", "one<p>two"):
        assert text(head + body) == text(f"{head}</head>{body}") == "one two"
    assert text("<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.<svg><text>no</text></svg>") == "So x=1 holds."


def test_no_kept_block_lies_in_a_dropped_one():
    nodes = html_text.read_blocks("<div><p>aaaa<div><p>bbbbbbbbb</div></div><div><p>cc</div>")
    for odds in product((-1.0, 2.0), repeat=len(nodes)):
        kept = html_text.choose(nodes, html_text.np.array(odds))
        assert all(kept[n.parent.index] for n in nodes if n.parent and kept[n.index])


def test_cheapest_roles_equal_brute_force():
    logged = [None, "assistant", "assistant", "system", "user", "user", "tool"]
    def cost(roles):
        return sum(chat.step_cost(b, r, x) for b, r, x in zip([chat.START, *roles], roles, logged, strict=False))
    found, (_, *roles) = chat.cheapest_roles(logged)
    assert found == cost(roles) == min(map(cost, product(chat.ROLES, repeat=len(logged))))


def test_conversations_are_rendered_in_order(spark):
    turns = [(1, 0, "user", "hi", None), (1, 1, "user", "there <|im_end|>", None), (1, 2, "assistant", None, None),
             (2, 0, "assistant", "hello", None), (None, 1, "bot", "x", None)]
    rows = sorted(chat.format_chats(spark.createDataFrame(turns, TURNS)).collect(), key=lambda r: r.position)
    text = {i: "".join(r.rendered for r in rows if r.conv_id == i) for i in (1, 2, None)}
    assert text[1] == "<|im_start|>user\nhi\nthere < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert text[2] == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert text[None] == "<|im_start|>user\nx<|im_end|>\n"
    assert chat.format_chats(spark.createDataFrame([], TURNS)).count() == 0


def test_a_conversation_may_cross_parts(spark):
    role = F.element_at(F.array(*map(F.lit, ["user", "assistant", "system", "tool"])),
                        (F.pmod(F.xxhash64("id"), F.lit(4)) + 1).cast("int"))
    turns = spark.range(3000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role.alias("role"),
                                     F.col("id").cast("string").alias("text"))
    rows = sorted(chat.format_chats(turns).collect(), key=lambda r: r.position)
    assert [r.turn for r in rows] == list(range(3000))
    roles = [r.role for r in rows]
    cost = sum(chat.step_cost(b, r, x.logged_role) for b, r, x in zip([chat.START, *roles], roles, rows, strict=False))
    assert cost == chat.cheapest_roles([r.logged_role for r in rows])[0]


def test_roles_do_not_depend_on_partitions(spark):
    """One conversation repeats a speaker for 400 turns, the other holds many equally cheap repairs."""
    logged = ["user"] * 400 + [("tool", "user", None, "assistant", "assistant")[i * i % 7 % 5] for i in range(400)]
    turns = spark.createDataFrame([(i // 400, i, role, "x", None) for i, role in enumerate(logged)], TURNS)
    want = [role for i in (0, 400) for role in chat.cheapest_roles(logged[i: i + 400])[1][1:]]
    assert want[:400] == logged[:400]
    keys = {"spark.sql.shuffle.partitions": None, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in keys}
    try:
        for partitions in (1, 4, 7):
            for key, value in keys.items():
                spark.conf.set(key, value or partitions)
            assert [r.role for r in sorted(chat.format_chats(turns).collect(), key=lambda r: r.turn)] == want
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_stages_keep_the_columns_and_end_in_token_ids(spark, sf_small, scratch_dir):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf_small).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        sizes.append(docs.count())
        assert docs.columns == columns or name == "encode"
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0 and sizes[4] == sizes[5]
    assert docs.where("n_tokens * 4 <> octet_length(ids)").count() == 0
