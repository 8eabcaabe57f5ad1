"""Tests for main text extraction from synthetic HTML pages."""

import html
import re

import pyarrow.parquet as pq
import pytest

from gaugeline.llm import html_extraction, queries
from gaugeline.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.corpus import collect_dicts, with_clashing_columns
from tests.support import make_df

ONE = "The river rose all night, and by morning the lower meadows, the towpath and two barns stood in water."
SECOND_PARAGRAPH = "Engineers opened the weir at six; the level fell slowly, as forecast, and nobody was hurt."
LINK_LIST_HTML = (
    "<ul>" + "<li><a href='/x'>Another page, with a long name</a>" * 8 + "</ul>"
)
COMMENTS_HTML = (
    "<p>I saw it too, and I must say, it was the worst flood in years. Really!</p>" * 9
)

PAGES = {
    "landmarks": (
        f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><main><article><header><h1>Flood</h1></header><p>{ONE}</p>"
        f"<div class='ad-slot'>Buy boots, today!</div><section><h2>After</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Barns<li>Path</ul>"
        f"</section><footer>Share this.</footer></article><section id=comments><article>{COMMENTS_HTML}</article></section>"
        f"</main><aside>{COMMENTS_HTML}</aside><form><p>Sign up, it is free.</p><button>Go</button></form>",
        ["Flood", ONE, "After", SECOND_PARAGRAPH, "Barns", "Path"],
    ),
    "ratios alone": (
        f"<div class=a>{LINK_LIST_HTML}</div><div class=b>Hello there</div><div class=c><h2>Flood</h2><div class=d><p>{ONE}"
        f"<p>{SECOND_PARAGRAPH}</div></div><div class=e><p>Weather<p>Tides<p>Sport</div><div class=f>(c) 2020, Paper</div>",
        ["Flood", ONE, SECOND_PARAGRAPH],
    ),
    "title above wrappers": (
        f"<article><h1>Flood</h1><div class=a><div class=b><p>{ONE}<p>{SECOND_PARAGRAPH}</div></div></article>",
        ["Flood", ONE, SECOND_PARAGRAPH],
    ),
    "lead beside a long body": (
        f"<div class=a>Tuesday</div><div><div class=t><h1>Flood</h1></div><div class=lead>In short.</div>"
        f"<div><div><div class=body>{f'<p>{ONE}' * 40}</div></div></div><div class=z>Print</div></div>",
        ["Flood", "In short.", *[ONE] * 40],
    ),
    "table": (
        f"<main><h1><a href=/>Levels</a></h1><p>{ONE}"
        "<div><table><tr><th>Gauge<td>4.2<tr><th>Weir<td>3</table></div></main>",
        ["Levels", ONE, "Gauge", "4.2", "Weir", "3"],
    ),
    "misleading wrapper": (
        f"<div>We use cookies, as all do.</div><div class=content-sidebar-wrap><article><p>{ONE}</article>"
        f"<div class=sidebar>{COMMENTS_HTML}</div></div>",
        [ONE],
    ),
    "misleading wrapper without a landmark": (
        f"<div>We use cookies.</div><div class=content-sidebar-wrap><h1>Flood</h1><p>{ONE}<p>{SECOND_PARAGRAPH}</div>",
        ["Flood", ONE, SECOND_PARAGRAPH],
    ),
    "adverts and comments within": (
        f"<body class=ads><article><p>{ONE} <span class=advert>Buy!</span> {SECOND_PARAGRAPH}<ins class=ad>Boots, cheap.</ins>"
        f"<pre><span class=comment># kept</span></pre><div class=kommentare>{COMMENTS_HTML}</div></article>",
        [f"{ONE} {SECOND_PARAGRAPH}", "# kept"],
    ),
    "unnamed comments": (
        f"<main><article><p>{ONE}<p>{SECOND_PARAGRAPH}</article><div class=x>{COMMENTS_HTML}</div></main>",
        [ONE, SECOND_PARAGRAPH],
    ),
    "tiny article": (
        f"<div class=ad>{ONE}</div><article><p>Hi</p></article><footer>{SECOND_PARAGRAPH}</footer>",
        ["Hi"],
    ),
    "inside a form": (
        f"<form><div>{LINK_LIST_HTML}</div><div>{f'<p>{ONE}</p>' * 6}</div></form>",
        [ONE] * 6,
    ),
    "markup": (
        "<title>No</title><style>p{}</style><script>var t='</p><p>';</script><!-- <p>no</p> --><P title='a>b'>"
        "x &lt;b&gt; &amp;amp;\n\t<b>y</b><i>z<br>w &#x1F30A; 1 < 2"
        "<p hidden>no<p style='display: none'>no<p>end<!-- cut",
        ["x <b> &amp; yz w 🌊 1 < 2", "end"],
    ),
    "plain text": ("just  words", ["just words"]),
    "only furniture": (
        f"<nav>{LINK_LIST_HTML}</nav><div class=cookie-notice>{ONE}</div><footer>{SECOND_PARAGRAPH}</footer>",
        [],
    ),
    "null": (None, []),
    "empty": ("", []),
    "long": (f"<p>{ONE}" * 20_000, [ONE] * 20_000),
    "deep": ("<div><b>" * 20_000 + ONE + "</span>" * 20_000, [ONE]),
    "broken": (f"<p>&#{'9' * 5000};<![x <a b='" + "<a " * 50_000, ["�"]),
}


def pages(spark, rows):
    return with_clashing_columns(
        make_df(
            spark,
            rows,
            "page_id long, url string, html string, text string, n_chars int",
        )
    )


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, dict]:
    rows = [
        (page_id, name, page) for page_id, (name, (page, _)) in enumerate(PAGES.items())
    ]
    return {
        row["url"]: row for row in collect_dicts(extract_main_text(pages(spark, rows)))
    }


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_and_drops_boilerplate(extracted, name):
    expected = "\n\n".join(PAGES[name][1])
    assert (extracted[name]["text"], extracted[name]["n_chars"]) == (
        expected,
        len(expected),
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    assert (
        extract_main_text(pages(spark, [(None, None, "<p>a.")] * 2)).collect()
        == [(None, None, "a.", 2)] * 2
    )
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_uses_path_ratios_when_class_names_are_uninformative(monkeypatch):
    def make_page(*texts: str) -> str:
        return "".join(
            f"<div class={name}><p>{text}<p>{text}</div>"
            for name, text in zip("xyz", texts)
        )

    for blocks in ((ONE, "Tides", "Sport"), ("Tides", "Sport", ONE)):
        assert extract_page_text(make_page(*blocks), 0.25) == f"{ONE}\n\n{ONE}"
    monkeypatch.setattr(html_extraction._Path, "fused_ratio", lambda path: 1.0)
    assert "Sport" in extract_page_text(make_page(ONE, "Tides", "Sport"), 0.25)


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, sample_dir):
    def get_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<br>", " "),
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    html_by_id = {
        row["page_id"]: row["html"]
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    }
    actual = queries.main_texts(spark, sample_dir).select("page_id", "text").collect()
    assert dict(actual) == {
        page_id: get_article_text(page) for page_id, page in html_by_id.items()
    }
    for page in (
        page for page in html_by_id.values() if len(get_article_text(page)) > 1500
    ):
        non_semantic_html = re.sub(
            "<(/?)(article|nav|footer)>", r"<\1div class=x\2>", page
        ).replace('class="ad"', "")
        assert extract_page_text(non_semantic_html, 0.25) == get_article_text(page)
