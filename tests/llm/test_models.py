"""Vectors, languages, quality and page texts on small inputs made up for the tests."""

import numpy as np
import pytest

from clvspark.llm.embedding_dedup import linked_vectors
from clvspark.llm.html_text import page_texts, visible_text
from clvspark.llm.language import best_path, label_languages, learn_languages
from clvspark.llm.quality import learn_quality, posteriors, score_quality


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("clvspark.llm.embedding_dedup.BLOCK", 16)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.09).astype(np.float32).tolist(), i % 2) for i in range(200)]
    rows += [(200 + i, rows[7][1], 1) for i in range(40)]
    rows += [(300, None, 1), (301, [0.0] * 8, 1), (302, [float("nan")] * 8, 1), (303, rows[0][1], None), (304, [1.0, None], 0), (305, [], 0)]
    good = rows[:240]
    x = np.array([r[1] for r in good], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    part = np.arange(240)
    while True:
        new = np.minimum(part, np.where(near, part, 999).min(axis=1))
        if (new == part).all():
            break
        part = new
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    out = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(vectors).collect()}
    assert len(out) == len(rows)
    assert {i: out[i] for i in range(240)} == {i: (int(near[i].sum()), int(part[i]), bool(part[i] == i)) for i in range(240)}
    assert all(out[i] == (0, i, True) for i in range(300, 306))
    assert linked_vectors(vectors.limit(0)).count() == 0


def test_best_path_is_the_best_of_all():
    rng = np.random.default_rng(1)
    for _ in range(60):
        scores, penalty = rng.normal(size=(6, 3)) * 3, 2.0
        paths = np.stack(np.meshgrid(*[range(3)] * 6), -1).reshape(-1, 6)
        worth = lambda p: scores[np.arange(6), p].sum() - penalty * np.count_nonzero(np.diff(p))
        assert worth(best_path(scores, penalty)) == pytest.approx(max(map(worth, paths)))


def test_languages_spans_and_scripts(spark):
    parts = {"en": "the house and this garden with these three ", "de": "das Haus und der schöne Garten sind hier ", "ru": "это дом и большой сад "}
    docs = spark.createDataFrame([(i, parts[k] * 5, k) for i, k in enumerate([*parts] * 4)], "doc_id long, text string, lang string")
    model = learn_languages(docs)
    rows = [(1, parts["en"] * 3), (2, parts["de"] * 4 + parts["en"] * 8), (3, "сад"), (4, None), (5, "123 — …"), (6, ""), (7, "DER SCHÖNE GARTEN")]
    texts = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    out = {r.doc_id: r for r in label_languages(texts, model).collect()}
    assert [out[i].lang_pred for i in range(1, 8)] == ["en", "en", "ru", "und", "und", "und", "de"]
    assert [s.lang for s in out[2].spans] == ["de", "en"] and out[4].score == 0.0
    assert {r.lang_pred for r in label_languages(texts, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_posteriors_recover_accuracies():
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.3
    right = np.array([0.95, 0.9, 0.8, 0.6])
    votes = np.where(rng.random((20_000, 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.2] = -1
    patterns, index, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    said = posteriors(patterns, counts.astype(float))[index.ravel()] > 0.5
    majority = (votes == 1).sum(axis=1) > (votes == 0).sum(axis=1)
    assert (said == truth).mean() > 0.93 and (said == truth).mean() > (majority == truth).mean()


def test_quality_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("toxic = 0")
    out = score_quality(docs, learn_quality(docs)).join(labels, "doc_id").toPandas()
    assert (out.keep == (out.quality == 1)).mean() > 0.93
    assert out[out.quality == 1].keep.mean() > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " ")], "doc_id long, text string")
    assert [r.keep for r in score_quality(odd, learn_quality(odd)).collect()] == [False] * 3
    assert score_quality(odd.limit(0), learn_quality(odd.limit(0))).count() == 0


def test_page_layout():
    assert visible_text("<p>One<p>Two <b>bold</b>&amp;<br>next<div hidden>no</div><script>x='</p>'</script>") == "One\n\nTwo bold&\nnext"
    assert visible_text("<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>") == "- a\n- b\n  3. x\n  4. y"
    assert visible_text("<table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table>") == "Name      | Qty\napple pie | 3"
    assert visible_text("<pre>  a\n   b</pre><span style='display: none'>no</span><!-- no -->1 < 2") == "  a\n   b\n\n1 < 2"
    assert visible_text("<div>" * 5000 + "deep" + "</div>" * 10 + "<a href='x>y'>link</a>").replace("\n", "") == "deeplink"


@pytest.mark.parametrize("attributes", ['title="The hidden cost of debt"', "data-tip='a hidden gem'", 'class="menu hidden md:block"', 'title="display:none"', 'data-type="hidden"', 'hidden style="display: flex"', 'style="display:none;display:block"'])
def test_words_in_attribute_values_hide_nothing(attributes):
    assert visible_text(f"<div {attributes}>seen</div>") == "seen"


@pytest.mark.parametrize("attributes", ["hidden", "HIDDEN=''", "id=a hidden", 'style="color:red; DISPLAY : none"', "style=display:none", 'style="visibility:hidden!important;visibility:visible"'])
def test_hidden_elements_are_left_out(attributes):
    assert visible_text(f"<div {attributes}>no</div>seen") == "seen"


def test_drawings_give_their_texts():
    drawing = "<svg><title/><title>no</title><defs><text>no</text></defs>no<path d='M0'/><g><text x=1>Sales <tspan>2020</tspan></text><text>Costs</text></g></svg>"
    assert visible_text(f"<p>See {drawing} here") == "See Sales 2020 Costs here"
    assert visible_text("<svg><foreignObject><div>inside</div></foreignObject><path><p>after") == "inside\n\nafter"



def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "u"), (2, "", "u"), (3, "<p", "u"), (3, "plain", "u")], "page_id long, html string, text string")
    assert sorted((r.page_id, r.text or str(r.text)) for r in page_texts(pages).collect()) == [(1, "None"), (2, ""), (3, "<p"), (3, "plain")]


def test_fractions_and_powers_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de")], "doc_id long, text string, lang string")
    texts = spark.createDataFrame([(1, "\u00bd \u00b2 5"), (2, "\u00bd the cat")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in label_languages(texts, learn_languages(docs)).collect()} == {1: "und", 2: "en"}


def test_page_layout_has_no_small_limits():
    deep = "<div>" * 300
    assert visible_text(f"{deep}a<p hidden>secret<b>too</b></p>b{'</div>' * 300}<p>c") == "ab\n\nc"
    assert visible_text(f"{deep}<div style='display:none'><p>secret</p></div><i>seen</i>") == "seen"
    assert visible_text("<ol start=12345><li>x<li>y</ol>") == "12345. x\n12346. y"
    wide = "w" * 90
    assert visible_text(f"<table><tr><td>{wide}<td>b<tr><td>a<td>c</table>") == f"{wide} | b\n{'a'.ljust(90)} | c"
    assert visible_text(f"<table><tr><td colspan=150>a<td>b<tr>{'<td>x' * 151}</table>").split("\n")[0].endswith("| b")


def test_cells_that_span_rows_keep_their_columns():
    page = "<table><tr><td rowspan=2>a<td>b<td rowspan=3>c<tr><td>d<tr><td>e<td>f<tr><td>g<td>h<td>i</table>"
    assert visible_text(page).split("\n") == ["a | b | c", "  | d", "e | f", "g | h | i"]
