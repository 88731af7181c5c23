"""Page extraction, chat formatting, toxicity and vector links on small made-up rows."""

from __future__ import annotations

import numpy as np

from bazaarlens.llm import chat_format, main_text, toxicity, vector_graph
from bazaarlens.llm.components import connected_components


def test_main_text_leaves_page_furniture_out(spark):
    # Made-up pages.
    article = ("<nav><a href=/>Home</a></nav><div class='cookie-bar'>We use cookies</div><article><header><h1>A &amp; B</h1>"
               "</header><p>First <b>bold</b>\n text.<p>Second&nbsp;one.<ul><li>item</ul><div class=comments><p>Nice!</div></article>"
               "<footer>&copy; us</footer><script>var a = '<p>no</p>'</script>")
    plain = ("<div><a>1</a> <a>2</a></div><div><p>A long paragraph of running text for readers.</p><p>Another long paragraph"
             " of text.</p></div><form>Your name</form>")
    rows = [(1, article, "x"), (2, plain, "x"), (3, None, "x"), (4, "", "x"), (5, "<p>cut &am", "x"), (6, "<nav>only</nav>", "x")]
    pages = main_text.with_main_text(spark.createDataFrame(rows, "page_id long, html string, main_text string"))
    assert {r.page_id: r.main_text for r in pages.collect()} == {
        1: "A & B\nFirst bold text.\nSecond one.\nitem",
        2: "A long paragraph of running text for readers.\nAnother long paragraph of text.",
        3: "", 4: "", 5: "cut &am", 6: ""}


def test_main_text_keeps_short_parts_that_lie_in_their_own_element():
    # A made-up page.
    parts = ["Rivers", "A short opening.", "Water runs down to the sea. " * 40, "Floods", "They come in spring.",
             "Rain feeds the springs. " * 12, "That is all."]
    menu = "<div><ul><li><a href=/>Home</a><li><a href=/b>Shop</a><li><a href=/c>Help</a></ul></div>"
    for tag in ("div", "section", "td"):
        body = "".join(f"<{tag}><p>{x}</p></{tag}>" for x in parts)
        assert main_text.main_text(f"<body>{menu}<div>{body}</div>{menu}<div>Our shop</div></body>").split("\n") == [
            x.strip() for x in parts]
    titled = f"<div><h1>Rivers</h1></div><div><a>Ann</a></div><div><a>Nature</a></div><div>{parts[2]}</div>{menu}"
    assert main_text.main_text(titled).split("\n") == ["Rivers", parts[2].strip()]


def test_names_forms_and_article_elements_are_only_hints():
    # Made-up pages.
    parts = ["A long paragraph about rivers that run down to the sea and carry sand, silt and stones.",
             "Another long paragraph about floods that come in spring when the snow melts in the hills."]
    body = "".join(f"<p>{x}</p>" for x in parts)
    for page in (f"<body><article class='post has-sidebar'>{body}</article>", f"<article id=comment-on-rivers>{body}</article>",
                 f"<form id=aspnetForm><nav>Home</nav>{body}</form>",
                 f"<div>{body}</div><article><a href=/>Lakes</a><p>Also of interest</p></article>",
                 f"<article>{body}<div class=comments><p>{'I live near one of them. ' * 2}</p></div></article>",
                 f"<form class=newsletter><p>Subscribe</p></form><div>{body}</div>"):
        assert main_text.main_text(page).split("\n") == parts
    assert main_text.main_text("<form>Your name</form>") == ""


def test_conversations_survive_formatting_and_are_learned_once(spark):
    # Made-up turns; some hold the template's own control strings.
    odd = ["a<|end|>b", "<\\|x<\\\\|", "<", None, "<|turn|>system<|text|>x", "x<|", "", "y" * 3000]
    rows = [(1, 0, "system", "be brief")] + [(1, i + 1, "assistant" if i % 2 else "user", t) for i, t in enumerate(odd * 3)]
    rows += [(2, 5, None, "late"), (2, 5, None, "late"), (2, None, "assistant", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_conversations(turns, budget=256, history=64)
    read = {r.conv_id: r for r in chat_format.read_conversations(windows).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r, t or "") for _, _, r, t in rows[:-3]]
    assert read[1].learned == [t or "" for _, _, r, t in rows[:-3] if r == "assistant"]
    assert [t.text for t in read[2].turns] == ["first", "late", "late"]
    first = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(first) > 3 and all(w.text.startswith("<|turn|>system<|text|>be brief<|end|>") for w in first)
    assert all(len(w.text) <= 4 * 256 + 40 or w.text.count("y" * 3000) == 1 for w in first)
    assert chat_format.format_conversations(turns.where("false")).count() == 0


def test_a_long_system_turn_is_not_repeated(spark):
    # Made-up turns: with 8,000 characters of instructions, and 100 short ones after them.
    rows = [(1, 0, "system", "s" * 8000)] + [(1, i, "assistant" if i % 2 == 0 else "user", f"turn {i}") for i in range(1, 101)]
    windows = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    texts = [r.text for r in windows.orderBy("window").collect()]
    assert len(texts) < 5 and sum(map(len, texts)) < 16_000
    read = chat_format.read_conversations(windows).first()
    assert [t.text for t in read.turns] == [text for *_, text in rows]


def test_toxicity_is_learned_from_labels(spark):
    rng = np.random.default_rng(1)

    def text(toxic: bool) -> str:
        words = [f"{a}{b}" for a, b in zip(rng.choice(["lo", "mi", "ra"], 40), rng.choice(["ta", "ne"], 40), strict=True)]
        return " ".join(words + ["dreadful"] * toxic)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 400] + [(401, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, model).collect()}
    held_out = [(scores[i] >= 0.3) == bool(x) for i, _, x in rows if i >= 400]
    assert np.mean(held_out) > 0.98 and scores[1000] == scores[1001] < 0.3
    assert 0 < toxicity.fit(["a", None], np.array([0, 0])).intercept * -1


def test_vector_links_match_a_full_scan(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres[i % 30] + 0.04 * rng.normal(size=16) for i in range(600)]).reshape(600, 16)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, rows[0][1], None), (604, [1.0], 0),
             (605, [None] * 16, 1), (606, [2 * x for x in rows[0][1]], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_graph.near_duplicate_vectors(frame).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 600 or i == 606]
    links = {i: [j for j, w, other in usable if j != i and other == label and v @ w >= 0.98] for i, v, label in usable}
    total = sum(map(len, links.values()))
    assert total > 1000 and len(found) == len(rows)
    assert all(found[i].n_links <= len(links[i]) for i in links)
    assert sum(found[i].n_links for i in links) >= 0.98 * total
    assert all(found[i].n_links == 0 and found[i].kept for i in range(600, 606))
    assert vector_graph.near_duplicate_vectors(frame.where("false")).count() == 0


def test_a_crowded_group_keeps_its_links_however_many_pivots_are_drawn(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "PER_PIVOT", 20)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 64))
    vectors[::3] = rng.normal(size=64) + 0.12 * rng.normal(size=(1000, 64))
    vectors[1::30] = vectors[2::30] + 0.12 * rng.normal(size=(100, 64))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.98).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vector_graph.near_duplicate_vectors(frame).collect()}
    assert all(found[i] <= n for i, n in enumerate(links))
    for group in (slice(0, None, 3), slice(1, None, 30)):
        assert sum(found[i] for i in range(3000)[group]) >= 0.97 * links[group].sum() > 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(99, i) for i in range(50, 60)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 50 for i in [*range(50, 60), 99]}}
