import pytest

from vitalake.llm.html_text import extract_pages, main_text

LONG = "Una frase larga, con comas, que dice bastante sobre el tema, para que cuente."

PAGES = [
    (f"<nav><a href=/>Inicio</a></nav><article><h1>T</h1><p>{LONG}</p><p>a&amp;b &lt;x&gt;</p></article><footer>F</footer>",
     f"T {LONG} a&b <x>"),
    (f"<body class='has-sidebar'><div class=site-header>H, h, h</div><div><p>{LONG}<p>dos<b>tres</b>\n cuatro</div>"
     f"<div id='comments'><p>{LONG} {LONG}</p></div><div class='ad-box'>compra</div></body>", f"{LONG} dostres cuatro"),
    (f"<div><p>{LONG}</p><ul><li>uno<li>dos <a href=x>enlace</a></ul><table><tr><td>c<td>d</table></div><form>busca</form>",
     f"{LONG} uno dos enlace c d"),
    (f"<script>var t='</p><p>no';</script><style>p{{}}</style><p>{LONG}<!-- <p>no -->", LONG),
    (f"<div><div><p>{LONG}</p></div><div><p>{LONG}</p></div></div><aside>lado</aside>", f"{LONG} {LONG}"),
    (f"<div><section>{f'<p>{LONG}</p>' * 10}</section><section><p>Fin breve.</p></section></div>", f"{' '.join([LONG] * 10)} Fin breve."),
    (f"<article><h1>Un título</h1><div><p>{LONG}</p></div></article>", f"Un título {LONG}"),
    (f"<div><p>{LONG}</p><div class='social-policy'><p>{LONG}</p></div></div>", f"{LONG} {LONG}"),
    (f"<div><p>{LONG}</p><div class='social-feed-x'><a href=a>uno</a> <a href=b>dos</a></div></div>", LONG),
    (f"""<div><p class="a"">{LONG}</p><p title='x > y'>dos</p><p id='z>tres</p></div>""", f"{LONG} dos tres"),
    ("solo texto", "solo texto"), (None, ""), ("", ""), ("<nav>menú</nav>", ""), ("<p>corta", "corta"), ("<p>corta</p", "corta"),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_main_text(page, text):
    assert main_text(page) == text


def test_deep_nesting_and_long_pages():
    assert main_text("<div>" * 5000 + LONG) == LONG
    assert main_text("<article>" + f"<p>{LONG}</p>" * 5000) == " ".join([LONG] * 5000)


def test_table_of_pages(spark):
    rows = [(k, "u", html, 1) for k, (html, _) in enumerate(PAGES)] + [(0, None, PAGES[0][0], None)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert sorted((r.page_id, r.text) for r in got) == sorted([(k, t) for k, (_, t) in enumerate(PAGES)] + [(0, PAGES[0][1])])
    assert all(r.n_chars == len(r.text) for r in got)
