"""Operators on pages, embeddings and conversations, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlytics.llm import capture_archive, chat_template, lattice_links, main_text

PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><div id="top-menu"><ul><li><a href=x>Home</a></li>
<li><a>News</a></li></ul></div><div class="cookie-notice"><p>We use cookies. <button>OK</button></p></div><div class="content">
<h1>The title</h1><p>First &amp; <i>best</i> para\n graph&nbsp;of the story, with some length to it.<p>Second paragraph of the same story.</div>
<div class="sidebar"><h3>Related</h3><p>Another story that is long enough.</p></div><section id="comments"><p>I liked this a lot.</p></section>
<form><label>Name</label><input></form><footer>&copy; 2020</footer></body></html>"""


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: copies, short equal payloads, nulls and clashing columns."""
    long = "<p>" + "word " * 40 + "</p>"
    rows = [(1, "http://a.example.com/x", PAGE), (2, "http://b.example.com/", long), (3, None, long), (4, "http://b.example.com/", long), (5, "x\ty", "short"), (6, "", "short"), (7, "u", None), (8, "u", "")]
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], "page_id long, url string, html string, key string, text string").repartition(3)


def test_main_text_leaves_the_rest_of_the_page(pages):
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert len(found) == 8 and found[7] == found[8] == ""
    assert found[1] == "The title\nFirst & best para graph of the story, with some length to it.\nSecond paragraph of the same story."


def test_self_closed_icon_hides_no_text():
    page = '<article><p>Before <svg class="icon"/>the icon.</p><p>After it<svg width="9"><path d="M0"/><text>drawn</text></svg>.</p></article>'
    assert [b.text for b in main_text.split_blocks(page)] == ["Before the icon.", "After it."]


def test_labeller_slopes_match_small_steps():
    random = np.random.default_rng(0)
    model = main_text.BlockLabeller.new(5)
    x, mask = random.normal(size=(4, 3, 5)), np.array([[1, 1, 1], [1, 1, 0], [1, 1, 0], [1, 0, 0]], bool)
    labels = random.integers(0, 2, mask.shape)

    def loss() -> float:
        return np.where(mask, np.logaddexp(0, np.where(labels, -1, 1) * model.logits(x, mask)), 0).sum() / mask.sum()

    for name, slope in model.slopes(x, mask, labels).items():
        at = tuple(random.integers(0, n) for n in slope.shape)
        model.weights[name][at] += 1e-5
        above = loss()
        model.weights[name][at] -= 2e-5
        assert slope[at] == pytest.approx((above - loss()) / 2e-5, abs=1e-6)
        model.weights[name][at] += 1e-5


def test_archive_round_trip(pages):
    given = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    found = {int(r["page"]): r for r in capture_archive.archive_and_read(pages).collect()}
    assert found.keys() == given.keys()
    for key, payload in given.items():
        assert (found[key]["payload_bytes"], found[key]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert found[key]["payload"] == (None if key in (3, 4) else payload)
    assert {k: r["refers_to"] for k, r in found.items() if r["record_type"] == "revisit"} == {3: "2", 4: "2"}


def test_index_finds_one_capture_among_many_blocks(spark, tmp_path):
    pages = spark.range(500).selectExpr("id AS page_id", "concat('http://h', id % 7, '.example.org/', id) AS url", "concat('page ', id) AS html")
    captures = capture_archive.write_archives(pages, str(tmp_path))
    index = capture_archive.build_index(captures, str(tmp_path), block_lines=16)
    wanted = captures.where("page in ('3', '444')").select("key")
    assert {r["page"]: bytes(r["payload"]) for r in capture_archive.read_captures(wanted, index).collect()} == {"3": b"page 3", "444": b"page 444"}
    assert capture_archive.read_captures(spark.createDataFrame([("zz",), ("",)], "k string"), index).count() == 0


def test_large_records_are_read_by_several_tasks(spark, tmp_path):
    pages = spark.range(200).selectExpr("id AS page_id", "concat('http://h/', id) AS url", "repeat(sha2(string(id), 512), 20) AS html")
    captures = capture_archive.write_archives(pages, str(tmp_path))
    index = capture_archive.build_index(captures, str(tmp_path))
    found = capture_archive.read_captures(captures.select("key"), index, task_bytes=4000)
    assert found.select(F.spark_partition_id()).distinct().count() > 4 and found.count() == 200


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_vector_links_match_all_pairs(spark, block_rows):
    random = np.random.default_rng(1)
    centres = random.normal(size=(25, 64))
    vectors = [(c + random.normal(size=64) * s).tolist() for c in centres for s in (0, 0.1, 0.15, 0.2, 0.3)]
    vectors += [vectors[0]] * 4 + [(2 * np.array(vectors[5])).tolist(), None, [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63, [1.0, 2.0], [2.0, 4.0], []]
    rows = [(k, v, "clash") for k, v in enumerate(vectors)]
    found = lattice_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component_id string"), block_rows=block_rows)
    found = {r["vec_id"]: r for r in found.collect()}
    linked = np.zeros((len(rows), len(rows)), bool)
    sound = [k for k, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    for a in sound:
        for b in sound:
            if a != b and len(vectors[a]) == len(vectors[b]):
                linked[a, b] = np.dot(vectors[a], vectors[b]) / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b]) >= 0.95
    component = np.arange(len(rows))
    for _ in rows:
        component = np.minimum(component, np.where(linked, component[None, :], len(rows)).min(1))
    assert {k: r["n_links"] for k, r in found.items()} == dict(enumerate(linked.sum(1).tolist()))
    assert {k: r["component_id"] for k, r in found.items()} == dict(enumerate(component.tolist()))


def test_lattice_point_is_the_nearest():
    x = np.random.default_rng(5).normal(size=(200, 8))
    own, *others = np.moveaxis(lattice_links.cells(x, 8), 1, 0)
    near = lambda p: ((x - p) ** 2).sum(1)
    assert all((near(own) <= near(o) + 1e-9).all() for o in others)
    assert ((own.sum(1) % 2) == 0).all() and (np.abs(2 * own - np.rint(2 * own)) < 1e-9).all()


def test_templates():
    render = chat_template.compile_template(
        "{% set n = 'x' + 'y' %}{{ n }}{% for m in items -%}  {% if loop.first %}[{% elif m == 'b' %}-{% else %}+{% endif %}{% generation %}{{ m | upper }}{% endgeneration %}{% endfor %}{% if not 1 == 1 %}never{% endif %}"
    )
    assert render(items=["a", "b", "c"]) == ("xy[A-B+C", [(3, 4), (5, 6), (7, 8)])
    assert chat_template.fold(chat_template.parse("a{{ 'b' | upper }}{% if true %}c{% endif %}")) == [chat_template.Output(chat_template.Constant("aBc"))]
    for broken in ("{{ a", "{% if a %}", "{{ a() }}", "{{ a | open }}", "{% for %}{% endfor %}", "{% what %}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.compile_template(broken)
    with pytest.raises(chat_template.TemplateError):
        chat_template.compile_template("{{ a.b }}")(a=object())


def test_conversations_read_back_as_given(spark):
    """Made-up turns whose texts hold the template's own control strings."""
    tricky = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<", "|im_end|>", "\\n", "a\nb", "", None]
    turns = [(c, t, "assistant" if (c + t) % 2 else "user", tricky[(c + t) % 8]) for c in range(8) for t in range(6)]
    turns += [(9, None, "odd\nrole\\", "x"), (9, 1, None, "y"), (9, 1, None, "y"), (None, 0, "assistant", "alone")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_template.read_conversations(chat_template.format_conversations(table)).collect()}
    for key in {t[0] for t in turns}:
        own = [(role or "", text or "") for _, _, role, text in sorted((t for t in turns if t[0] == key), key=lambda t: (t[1] is not None, t[1] or 0))]
        assert [(t["role"], t["text"]) for t in found[key]["turns"]] == own
        assert found[key]["learnt"] == "".join(text for role, text in own if role == "assistant")
    assert chat_template.format_conversations(table.where("false")).count() == 0


def test_empty_tables(pages, spark):
    none = pages.where("false")
    assert main_text.extract_main_text(none).count() == 0
    assert capture_archive.archive_and_read(none).count() == 0
    assert lattice_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("page, texts", [
    ("<p title='it's'>First part.</p><p>Don't lose me.</p>", ["First part.", "Don't lose me."]),
    ('<p>Before</p><img src="a.png""><p>After</p>', ["Before", "After"]),
    ('<p data-x="a > b" class = \'c\'>Kept</p><p a="1" b>and "quoted" > text</p>', ["Kept", 'and "quoted" > text']),
])
def test_stray_quotes_lose_no_text(page, texts):
    assert [block.text for block in main_text.split_blocks(page)] == texts


def test_unclosed_elements_take_little_room():
    """A made-up broken page whose elements are never closed."""
    page = "".join(f"<div class='c{k % 9}'>{k}" for k in range(50_000)) + "</p></div><p>end"
    tracemalloc.start()
    blocks = main_text.split_blocks(page)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(blocks) == 50_001 and blocks[-1].text == "end"
    assert peak < 60e6


def test_batches_of_pages_keep_every_page(spark, monkeypatch):
    monkeypatch.setattr(main_text, "BATCH_BLOCKS", 3)
    rows = [(k, f"<article><h1>Page {k}</h1>" + "".join(f"<p>Paragraph {j} of page {k}, which tells its story.</p>" for j in range(k % 5)) + "</article>") for k in range(40)]
    found = main_text.extract_main_text(spark.createDataFrame([(k, "u", h) for k, h in rows], "page_id long, url string, html string").coalesce(1))
    assert {r["page_id"]: r["text"].count("Paragraph") for r in found.collect()} == {k: k % 5 for k, _ in rows}
