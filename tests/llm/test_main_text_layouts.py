"""Main text of pages whose layouts training never sees. All texts are made up for the test."""

import pytest
from pyspark.sql import functions as F

from hopscotch.llm.main_text import default_model, extract_pages, main_text

LONG = "The harbour was rebuilt after the storm, and the boats came back one by one during the following spring. " * 4
A, B, C = (f"{name} {LONG}".strip() for name in ("First.", "Second.", "Third."))
SHORT = "It rained."
FORM = '<form action="/s"><input name="m"><button>Send</button></form>'
MENU = '<nav><a href="/">Home</a><a href="/n">News</a></nav>'
LINKS = '<ul><li><a href="/1">The old harbour</a></li><li><a href="/2">The new harbour</a></li></ul>'
LINKED = "The old harbour\nThe new harbour"

PAGES = {
    "form and button": (f"<article><p>{A}</p>{FORM}<button>Print</button><p>{B}</p></article>", f"{A}\n{B}"),
    "form, button, three paragraphs": (f"<article><p>{A}</p>{FORM}<button>Print</button><p>{B}</p><p>{C}</p></article>", f"{A}\n{B}\n{C}"),
    "two asides and a form": (f"<article><p>{A}</p><aside>Weather</aside><aside><p>Tides</p></aside>{FORM}<p>{B}</p></article>", f"{A}\n{B}"),
    "linked paragraph": (f'{MENU}<article><p>{A}</p><p><a href="/m">A map of the harbour</a></p><p>{B}</p></article>', f"{A}\nA map of the harbour\n{B}"),
    "linked list": (f"{MENU}<article><h1>Harbour</h1><p>{A}</p>{LINKS}<p>{B}</p></article>", f"Harbour\n{A}\n{LINKED}\n{B}"),
    "discussion in main": (f'<main><h1>Harbour</h1><p>{A}</p><p>{B}</p><div class="discussion"><p>I was there too.</p><p>So was I, with my brother.</p></div></main>', f"Harbour\n{A}\n{B}"),
    "comments in main": (f'<main><p>{A}</p><div id="comments"><div><p>{SHORT}</p></div><div><p>Lovely boats, all of them.</p></div></div></main>', A),
    "button first": (f"<main><button>Print</button><h1>Harbour</h1><p>{A}</p></main>", f"Harbour\n{A}"),
    "copyright in a div": (f"{MENU}<article><p>{A}</p></article><div>© 2020 Harbour News</div>", A),
    "copyright in a paragraph": (f"<main><p>{A}</p><p>{B}</p></main><div><p>Copyright Harbour News. All rights reserved.</p></div>", f"{A}\n{B}"),
    "plain wrappers": (f'<div class="grid"><div class="col">{MENU}</div><div class="col"><article><p>{A}</p><p>{SHORT}</p></article></div></div>', f"{A}\n{SHORT}"),
    "search before": (f"<header>{FORM}</header><article><h2>Harbour</h2><p>{A}</p></article><footer>Harbour News</footer>", f"Harbour\n{A}"),
    "many adverts": ("<article>" + f'<p>{A}</p><div class="ad">Buy a boat.</div>' * 4 + "</article>", "\n".join([A] * 4)),
    "nested sections": (f"<article><section><h2>One</h2><p>{A}</p></section><section><h2>Two</h2><p>{SHORT}</p></section></article>", f"One\n{A}\nTwo\n{SHORT}"),
    "table and list": (f"<article><p>{A}</p><table><tr><th>Boat</th><td>Anna</td></tr></table><ol><li>Row</li><li>Sail</li></ol></article>", f"{A}\nBoat\nAnna\nRow\nSail"),
    "share links inside": (f'<article><p>{A}</p><div class="social share"><a href="/s">Send on</a></div><p>{B}</p></article>', f"{A}\n{B}"),
    "sidebar": (f'<div class="content"><p>{A}</p><p>{B}</p></div><div class="sidebar"><p>{SHORT} Open daily.</p></div>', f"{A}\n{B}"),
    "newsletter": (f'<main><p>{A}</p><form class="newsletter"><p>Letters every week.</p><input><button>Join</button></form><p>{B}</p></main>', f"{A}\n{B}"),
    "cookie notice": (f'<div class="cookie notice"><p>We store data.</p><button>Fine</button></div><article><p>{A}</p></article>', A),
    "short article": (f"{MENU}<article><h1>Rain</h1><p>{SHORT}</p></article><footer>Weather desk</footer>", f"Rain\n{SHORT}"),
    "quotes": (f"<article><blockquote><p>{SHORT}</p></blockquote><p>{A}</p><aside>Tides</aside></article>", f"{SHORT}\n{A}"),
    "text without paragraphs": (f'<div class="post">{A}<br>{B}</div><div class="footer">Imprint</div>', f"{A} {B}"),
    "related inside": (f'<article><p>{A}</p><section class="related"><h3>More</h3>{LINKS}</section></article>', A),
    "navigation inside": (f"<article>{MENU}<h1>Harbour</h1><p>{A}</p></article>", f"Harbour\n{A}"),
}


@pytest.mark.parametrize("layout", PAGES)
def test_layout(layout):
    html, want = PAGES[layout]
    assert main_text(f"<html><head><title>x</title></head><body>{html}</body></html>", default_model()) == want


def test_odd_pages(spark):
    rows = [(1, "u", None, "x", 7), (2, None, "", "x", 7), (2, "u", "<nav>only</nav>", "x", 7), (3, "u", f"<article><p>{A}</p>", "x", 7), (3, "u", f"<article><p>{A}</p>", "x", 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = sorted((tuple(r) for r in extract_pages(pages).collect()), key=str)
    assert found == sorted([(1, "u", "", 0), (2, None, "", 0), (2, "u", "", 0), (3, "u", A, len(A)), (3, "u", A, len(A))], key=str)
    assert extract_pages(pages.where(F.lit(False))).count() == 0
