import gzip
import math

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm.extract import extract_main_text, main_text
from eventlens.llm.neighbours import nearest_neighbours
from eventlens.llm.warc import archive_and_read, digest, render, salvage


def exact(rows, k):
    good = {}
    for i, v in rows:
        if i is not None and v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v) and any(v):
            good[i] = np.array(v, np.float64)
    for q in sorted(i for i in good if i % 5 == 0):
        near = sorted(((-float(good[q] @ v), i) for i, v in good.items() if i != q))[:k]
        yield from ((q, rank, i) for rank, (_, i) in enumerate(near, 1))


def test_neighbours_equal_brute_force_in_one_leaf_and_nearly_in_many(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.normal(size=8).astype(np.float32)]) for i in range(600)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)]  # one vector many times
    rows += [(2000, None), (2005, [0.0] * 8), (2010, [float("nan")] * 8), (2015, [1.0] * 3), (2020, [None] * 8), (None, [1.0] * 8), (25, rows[25][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    want = list(exact(rows, 6))
    one = nearest_neighbours(vectors, "id % 5 = 0", k=6, leaf_rows=10_000).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in one) == want
    many = nearest_neighbours(vectors, "id % 5 = 0", k=6, leaf_rows=32).collect()
    found = {(r.query_id, r.vec_id) for r in many} & {(q, i) for q, _, i in want}
    assert len(many) == len(want) and len(found) > 0.9 * len(want)
    assert nearest_neighbours(vectors.where("false"), "id % 5 = 0").count() == 0
    assert nearest_neighbours(vectors.where("vec_id = 5"), "id % 5 = 0").count() == 0


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://a/", "same"), (2, "http://b/\r\nX: y", "same"), (3, None, None), (4, "http://c/", ""), (5, "http://d/", "été\0\r\n\r\nWARC/1.1\r\n" * 50), (6, "http://e/", "x" * 17_000_000)]
    got = {r.record_id.strip("<>").rpartition(":")[2]: r for r in archive_and_read(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)).collect()}
    assert {k: r.record_type for k, r in got.items()} == {"1": "revisit", "2": "response", "3": "revisit", "4": "response", "5": "response", "6": "response"}
    assert got["1"].refers_to == "<urn:page:2>" and got["1"].payload_length == 4 and got["1"].payload_digest == digest(b"same")
    for i in (2, 4, 5, 6):
        assert bytes(got[str(i)].payload) == rows[i - 1][2].encode()


def test_salvage_goes_on_after_damage():
    made = [render(f"<urn:page:{i}>", "response", "http://x/", b"payload %d " % i * 40, digest(b"payload %d " % i * 40), None, "2020-01-01T00:00:00Z") for i in range(6)]
    cut, wrong = made[1][: len(made[1]) // 2], bytearray(made[3])
    wrong[len(wrong) // 2] ^= 0xFF  # deliberately damaged for this test
    data = b"junk" + made[0] + cut + made[2] + bytes(wrong) + gzip.decompress(made[4]) + made[5]
    found = list(salvage(data))
    assert [r.headers["warc-record-id"] for _, _, r in found if r] == [f"<urn:page:{i}>" for i in (0, 2, 4, 5)]
    assert [(p, n) for p, n, r in found if not r] == [(0, 4), (4 + len(made[0]), len(cut)), (data.index(bytes(wrong)), len(wrong))]
    assert sum(n for _, n, _ in found) == len(data)
    assert list(salvage(b"")) == []


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site name</header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies, a lot of them, on every page of this site.</div><article><h1>Caf&eacute;   opens</h1>
<p>The new caf&eacute; opened its doors on Monday, and <b>many people</b> came<br>to see it for themselves.<p>They liked it.
<p>The owner said that the place had been empty for years before the work began in spring.</p><section id="comments"><p>First! What a long and thoughtful comment this is, really.</p></section></article>
<aside>Read more</aside><footer>&copy; 2020</footer></body></html>"""


def test_main_text_leaves_page_furniture_out():
    assert main_text(PAGE).split("\n") == [
        "Café opens", "The new café opened its doors on Monday, and many people came to see it for themselves.", "They liked it.",
        "The owner said that the place had been empty for years before the work began in spring.",
    ]
    assert [main_text(x) for x in ("", "<p>", "just text", "<nav>menu</nav>", "<b>a</i></b> <!-- b", "&#0;&bogus;<")] [:4] == ["", "", "just text", ""]


def test_long_blocks_do_not_displace_short_ones():
    """Invented pages."""
    short, long_ = "word " * 20, "word " * 2000
    blocks = [short] * 500 + [long_] + [short] * 500
    for tag in ("article", "div"):
        assert len(main_text(f"<{tag}>" + "".join(f"<p>{b}</p>" for b in blocks) + f"</{tag}>").split("\n")) == 1001
    paragraph, item = f"<p>{'word ' * 80}</p>", "an item of a few words ok"
    menu = "<ul>" + '<li><a href="/">somewhere else</a></li>' * 10 + "</ul>"
    for group in (f"<ul>{f'<li>{item}</li>' * 10}</ul>", f"<blockquote>{item}</blockquote>" * 10, f"<table><tr>{f'<td>{item}</td>' * 10}</tr></table>"):
        text = main_text(f"<body>{menu}{paragraph * 5}{group}{paragraph * 5}</body>")
        assert text.count(item) == 10 and "somewhere" not in text


def test_an_article_with_text_of_its_own_is_never_empty():
    """An invented page, most of whose text is links."""
    assert "Closed today" in main_text("<article><p>Closed today.</p>" + '<p><a href="/">All our other opening hours</a></p>' * 5 + "</article>")


def test_pages_without_text_give_empty_rows(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, "u", None), (2, None, ""), (None, "v", PAGE)], "page_id long, url string, html string").withColumn("id", F.lit(1))
    got = extract_main_text(pages).collect()
    assert sorted(r.n_chars for r in got)[:3] == [0, 0, 0] and len(got) == 4 and max(r.n_chars for r in got) == len(main_text(PAGE))
