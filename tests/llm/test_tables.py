"""Search, archives, extraction, fingerprints and mixing on small built tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.llm import extraction, imatch, mixing, topk, warc


def test_top_k_matches_comparing_everything(spark):
    draw = np.random.default_rng(7)
    rows = [(i, [float(x) for x in draw.normal(0, 1, 5)]) for i in range(400)] + [(400 + i, [1.0] * 5) for i in range(20)]
    odd = [(900, None), (901, [float("nan")] * 5), (902, [None, 1.0, 1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows + odd, "id long, e array<double>").select("id", topk.integer_vector(F.col("e")).alias("v"))
    got = sorted(map(tuple, topk.top_k(vectors, vectors.where("id % 100 = 0"), 7).collect()))
    data = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows}
    want = []
    for q in (i for i in data if i % 100 == 0):
        best = sorted((-int(data[q] @ v), i) for i, v in data.items() if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == sorted(want)
    assert topk.top_k(vectors.where("false"), vectors.where("false")).count() == 0


def test_archives_round_trip_at_any_split(spark, scratch_dir):
    long, copy = "<p>" + "é text " * 5000, "same page " * 20
    pages = [(5, "http://a", copy), (3, "http://b", copy), (9, None, None), (4, "http://c", "tiny"), (6, "http://d", "tiny"), (7, "x\r\ny", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    files = warc.write_archives(table, f"file://{scratch_dir}/archive")
    assert warc.read_archives(files, f"file://{scratch_dir}", 100).select(F.spark_partition_id()).distinct().count() > 3
    for split in (100, 1 << 20):
        rows = {r.page_id: r for r in warc.read_archives(files, f"file://{scratch_dir}", split).collect()}
        assert len(rows) == len(pages)
        for page_id, _, html in pages:
            data = (html or "").encode()
            assert (rows[page_id].full_bytes, rows[page_id].full_digest) == (len(data), hashlib.sha256(data).hexdigest())
            assert rows[page_id].payload == (None if page_id == 5 else data)
        assert [(i, r.refers_to) for i, r in rows.items() if r.record_type == "revisit"] == [(5, 3)]


def test_extraction_leaves_out_what_frames_the_article():
    page = (
        "<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class=side-bar-sidebar><p>About</p></div>"
        "<div id=content><h1>Title {0}</h1><p>Fish &amp;  chips\n{0}<p>More<br>text {0}</div><div class='comments'><p>First! {0}</p></div>"
        "<script>var p='<p>';</script><form>Name</form><footer>&copy; us</footer></body></html>"
    )
    texts = extraction.extract([page.format(i) for i in range(4)] + ["", "plain"])
    assert texts[2] == "Title 2\n\nFish & chips 2\n\nMore text 2" and texts[4:] == ["", "plain"]


def test_extraction_finds_text_after_scripts_and_open_heads():
    pages = [
        "<script>for(i=0;i<n;i++)f()</script><p>Text",
        "<head><title>a < b</title><script>if(a<b)f('</p>')</script><body><p>Text</p>",
        "<head><meta charset=utf-8><title>Name</title><p>Text</p>",
        "<head><title>Name</title>Text",
        "<p>Text</p><style>p<b{}",
        "<button><p>Text</p>",
    ]
    assert [extraction.extract([p]) for p in pages] == [["Text"]] * len(pages)


def test_extraction_keeps_the_text_of_copies():
    page = "<body><div class=menu>Home</div><div class=text><p>Story {}</p><p>It goes on for {} days</p></div>"
    copies = [page.format("one", 1)] * 5 + [page.format("two", 2)]
    assert extraction.extract(copies) == ["Story one\n\nIt goes on for 1 days"] * 5 + ["Story two\n\nIt goes on for 2 days"]
    marked = [page.format("one", 1) + f"<!-- {k} -->" for k in range(8)]
    assert extraction.extract(marked) == ["Story one\n\nIt goes on for 1 days"] * 8


def test_extraction_looks_past_the_names_of_frames_around_and_inside_the_article():
    story = "<article><div class=entry-header><h1>Title {0}</h1></div><p>A long story about {0}</p>{1}<div class=share-bar>Tell friends</div></article>"
    work = "<section id=related-work><p>Others wrote too</p></section>"
    menu = "<nav>Home</nav>"
    for frame in ("<div class=content-sidebar-wrap>{}</div>", "<form>{}</form>", "<div>{}</div>"):
        pages = [frame.format(menu + story.format(k, work if k == 1 else "")) for k in range(4)]
        wanted = [f"Title {k}\n\nA long story about {k}" + "\n\nOthers wrote too" * (k == 1) for k in range(4)]
        assert extraction.extract(pages) == wanted, frame
    assert extraction.extract([f"<form>{menu}<div><p>Text {k}</p></div><footer>Imprint</footer></form>" for k in range(4)]) == [f"Text {k}" for k in range(4)]
    comments = "<article><p>A story of some length</p></article><div class=comments><article>Nice</article><article>Well said</article></div>"
    assert extraction.extract([comments]) == ["A story of some length"]


def test_extraction_leaves_out_adverts_and_comments_inside_the_article():
    # Made-up pages; only one of them has an advert in a frame of its own.
    story = "<article><p>Story {0} is long enough</p><p class='advertisement'>Buy now</p>{1}<p>It ends {0}</p><ul><li>One</li><li class=comment>First!</li></ul></article>"
    pages = [story.format(k, "<div class='advertisement'><p>Only here</p></div>" if k == 2 else "") for k in range(6)]
    assert extraction.extract(pages) == [f"Story {k} is long enough\n\nIt ends {k}\n\nOne" for k in range(6)]


def test_extraction_keeps_what_most_pages_repeat():
    page = "<div class=top>Home</div><div class=text><p>Chapter {0} of a long story</p><p>To be continued.</p></div>"
    wanted = [f"Chapter {k} of a long story\n\nTo be continued." for k in range(6)]
    assert extraction.extract([page.format(k) for k in range(6)]) == wanted
    assert [extraction.extract([page.format(k)])[0] for k in range(6)] == wanted


def test_one_odd_page_leaves_the_template_as_it_is():
    page = "<div class=top><p>Weather {0}, wind {0}</p></div><div class=text><p>A long story about {0}</p></div>"
    texts = extraction.extract([page.format(k) for k in range(5)] + ["<ul><li>Another kind of page</ul>"])
    assert texts == [f"A long story about {k}" for k in range(5)] + ["Another kind of page"]


def test_menus_repeated_within_the_text_are_left_out():
    # Made-up pages without telling names, whose menu stands above and below the story.
    menu = "<div class=c7><a>Home</a> <a>World {0}</a></div>"
    page = f"<div class=c1>{menu}<div class=c2><p>Story {{0}} is long enough</p></div><div class=c2><p>It <a>goes</a> on</p></div>{menu}</div>"
    assert extraction.extract([page.format(k) for k in range(6)]) == [f"Story {k} is long enough\n\nIt goes on" for k in range(6)]


def test_repeated_classes_are_nested_and_kept_in_order():
    lists = ["".join(f"<ul class=r>{'<div class=n></div>' * n}</ul>" for n in sizes) for sizes in ((2, 1), (1, 3, 2), ())]
    sources = [f"<div class=top>{x}<ol></ol></div>" for x in lists]
    pages = [extraction.read_page(x) for x in sources]
    slots = extraction.nested_slots(pages, extraction.root_template(pages))
    inner = [s for page, found in zip(pages, slots, strict=True) for tag, s in zip(page.tags, found, strict=True) if tag.endswith(">div.n") and tag[0] != "/"]
    assert len(inner) == 9 and len(set(inner)) == 1 and [x.rsplit(">", 1)[1] for x in inner[0]] == ["div.top", "ul.r", "div.n"]
    # Two tags in no fixed order are no class.
    mixed = [extraction.read_page(x) for x in ("<ul><ol>", "<ol><ul>")]
    for page, tags in zip(mixed, ("ab", "ba"), strict=True):
        page.tags = list(tags)
    assert {s for found in extraction.nested_slots(mixed, set()) for s in found} == {("",)}


def test_extraction_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "http://h/1", "<p>a</p>"), (2, "http://h/1", "<p>a</p>"), (None, "x", "")], "page_id long, url string, html string")
    assert sorted(r.text for r in extraction.main_text(pages, group=1).collect()) == ["", "", "a", "a"]


def test_fingerprints_tell_halves_from_strangers(spark):
    texts = [" ".join(f"t{(k * 37 + j * (k + 1)) % 900}" for j in range(120)) for k in range(60)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, None, "", texts[0]])], "doc_id long, text string")
    both = imatch.edited(docs)
    rows = {r.doc_id: r for r in both.collect()}
    assert rows[62].next_id == 0 and rows[5].edited == texts[5][: -(len(texts[5]) // 2)] + texts[6][: len(texts[5]) // 2]
    prints = imatch.fingerprints(both, imatch.lexicon(docs, commonest=0.5), "text", "edited")
    near = prints.select("doc_id", "text", imatch.likeness(F.col("text"), F.col("edited")).alias("near")).collect()
    by_id = {r.doc_id: r.text for r in near}
    assert by_id[0] == by_id[62] and by_id[60] == by_id[61]
    strangers = np.mean([a == b for k in range(59) for a, b in zip(by_id[k], by_id[k + 1], strict=True)])
    assert np.mean([r.near for r in near if r.doc_id < 60]) > strangers + 0.1


def test_splitting_tree_deals_every_block_once(spark, monkeypatch):
    sources = spark.createDataFrame([(1, 5000), (2, 37), (3, 0), (4, 963)], "rank long, blocks long")
    dealt = sorted(map(tuple, mixing.shard_quotas(sources, 8).select("rank", "shard", "first", "quota").collect()))
    monkeypatch.setattr(mixing, "SPREAD", 3)
    assert dealt == sorted(map(tuple, mixing.shard_quotas(sources, 8).select("rank", "shard", "first", "quota").collect()))
    for rank, blocks in sources.collect():
        own = [(first, quota) for r, _, first, quota in dealt if r == rank]
        assert len(own) == 256 and own[-1][0] + own[-1][1] == blocks and all(a + q == b for (a, q), (b, _) in zip(own, own[1:]))
    sizes = [sum(q for _, s, _, q in dealt if s == shard) for shard in range(256)]
    assert sum(sizes) == 6000 and max(sizes) - min(sizes) <= 1


def test_targets_match_a_plain_calculation(spark):
    words = {"a": 100, "b": 5000, "c": 40_000, "d": 10, None: 3000}
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, rest = {}, 1.5 * sum(words.values())
    while free := [s for s in words if s not in target]:
        level = rest / sum(weight[s] for s in free)
        full = [s for s in free if 2 * words[s] < weight[s] * level]
        for s in full or free:
            target[s] = 2.0 * words[s] if full else weight[s] * level
        rest -= sum(target[s] for s in full)
    sources = spark.createDataFrame([(s, n, 1) for s, n in words.items()], "source string, words long, documents long")
    found = {r.source: r.target for r in mixing.targets(sources).collect()}
    assert found == pytest.approx(target)


def test_mix_meets_its_targets(spark):
    rows = [(k, "word " * (k % 40), [None, "b", "a", "c"][k % 4] if k % 3 else "a") for k in range(3000)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string")
    plan = mixing.plan(docs)
    first = {r.key: (r.size, len(r.places)) for r in plan.collect()}
    again = {r.key: (r.size, len(r.places)) for r in mixing.plan(docs.repartition(7)).collect()}
    assert first == again and max(n for _, n in first.values()) <= 2
    keyed = docs.select("source", mixing.document_key("doc_id", "source", "text").alias("key")).join(plan, "key")
    for r in keyed.groupBy("source").agg(F.sum(F.col("size") * F.size("places")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 40, r
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.where("false")).count() == 0


@pytest.mark.parametrize(("total", "marked", "drawn"), [(50, 20, 25), (1000, 3, 500), (10, 10, 4), (0, 0, 0)])
def test_hypergeometric_draws(spark, total, marked, drawn):
    u = (F.col("id") + 0.5) / 4000
    args = [F.lit(x).cast("long") for x in (total, marked, drawn)]
    got = np.array([r[0] for r in spark.range(4000).select(mixing.hypergeometric(*args, u)).collect()])
    mean = drawn * marked / max(1, total)
    assert abs(got.mean() - mean) < 0.01 * (1 + mean) and got.min() >= max(0, drawn + marked - total) and got.max() <= min(drawn, marked)


def test_quotas_are_exact_and_shards_even(spark):
    sources = spark.createDataFrame([(1, 501), (2, 77), (3, 1)], "rank long, blocks long")
    rows = mixing.shard_quotas(sources, 3).collect()
    assert {k: sum(r.quota for r in rows if r["rank"] == k) for k in (1, 2, 3)} == {1: 501, 2: 77, 3: 1}
    sizes = [sum(r.quota for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 3
