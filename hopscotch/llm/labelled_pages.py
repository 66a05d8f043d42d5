"""Example pages, made up for training, with their main text marked.

An element with ``data-main`` belongs to the main text, with all that it
holds; ``data-other`` takes an element inside it out again.
"""

import random

#: Class names that sites give to the main text, and to everything else.
MAIN_NAMES = "content article post entry story text main body page".split()
OTHER_NAMES = (
    "ad ads advert sponsored promo banner cookie consent notice popup sidebar widget related recommended comments comment "
    "reply share social newsletter subscribe login footer header topbar menu nav navigation breadcrumb disclaimer tags author"
).split()
SENTENCES = [
    "The old mill at the edge of the village has been turning again since last week.",
    "Nobody knew how to mend the wheel, so three neighbours learnt it from a book.",
    "It took them all winter.",
    "Flour from the mill is sold on Saturdays, and children may watch how it is made.",
    "Stone by stone.",
    "A wheel of oak.",
]


def _site(number: int, other: str) -> str:
    """A page whose main text stands beside, and now and then around, a part named ``other``."""
    name, lines = MAIN_NAMES[number % len(MAIN_NAMES)], SENTENCES[number % 3 :] + SENTENCES
    part = f'<div class="{other}"><p>{lines[1]}</p><p>{lines[2]} {lines[3]}</p></div>'
    inside = part.replace(">", " data-other>", 1) if number % 3 == 0 else ""
    text = f'<div class="{name}" data-main><h1>{lines[2]}</h1><p>{lines[0]}</p>{inside}<p>{lines[2]}</p><p>{lines[3]}</p></div>'
    before = number % 2 * part
    return f'<html><body><ul class="menu"><li><a href="/">Start</a></li></ul>{before}{text}{"" if before else part}</body></html>'


LINK = '<a href="/x">{2}</a>'
#: What articles are made of.
TEXT_PARTS = [
    "<p>{0}</p>", "<p>{0} {1} {2}</p>", "<p>{0} {1} {2} {3}</p>", "<h2>{2}</h2><p>{0} {1}</p>", "<blockquote>{0}</blockquote>", "<ol><li>{0}</li><li>{2}</li></ol>",
    f"<p>{LINK}</p>", f"<ul><li>{LINK}</li></ul>", f"<ul><li>{LINK}</li><li>{LINK}</li></ul>", f"<ol><li>{LINK}</li><li>{LINK}</li><li>{LINK}</li></ol>", "<table><tr><td>{2}</td><td>{0}</td></tr></table>",
    "<section><h3>{2}</h3><p>{0}</p></section>", "<div><p>{0} {1}</p></div>", "<figure><figcaption>{2}</figcaption></figure>", "{0} {1}<hr>", "<pre>{2}</pre>",
]
#: What stands inside or beside articles without being part of them.
OTHER_PARTS = [
    '<form data-other><input name="q"><button>{2}</button></form>', "<form data-other><label>{2}</label><select><option>{2}</option></select><button>{2}</button></form>",
    "<button data-other>{2}</button>", "<aside data-other><p>{0} {1}</p></aside>", f"<aside data-other><h3>{{2}}</h3><ul><li>{LINK}</li></ul></aside>",
    '<div class="discussion" data-other><p>{0}</p><p>{1} {2}</p></div>', '<section id="comments" data-other><div><p>{0} {1}</p></div><form><button>{2}</button></form></section>',
    '<div class="ad" data-other>{0}</div>', f'<div class="share" data-other>{LINK} {LINK}</div>', f"<nav data-other>{LINK}{LINK}{LINK}</nav>",
    f'<div class="related" data-other><h3>{{2}}</h3><p>{LINK}</p></div>', '<div class="reader responses" data-other><p>{0} {1} {2}</p></div>',
]
ITEM = f"<li>{LINK}</li>"
PAGE_HEADS = [
    f"<nav><ul>{ITEM * 3}</ul></nav>", f"<nav><ul>{ITEM * 9}</ul></nav>", f"<header><div>{{2}}</div>{LINK}</header>", f'<div class="menu">{LINK} {LINK}</div>',
    f"<ul>{ITEM * 6}</ul>", f'<header><div class="nav"><ul>{ITEM * 12}</ul></div></header>', "",
]
PAGE_FEET = ["<footer>{0}</footer>", f"<footer><p>{{2}}</p>{LINK}</footer>", "<div>© 2021 {2}</div>", "<div><p>Copyright {2} All rights reserved.</p></div>", '<div class="footer">{0}</div>', ""]
FRAMES = [
    "<article data-main>{}</article>", "<main data-main>{}</main>", '<div class="content" data-main>{}</div>', "<main><article data-main>{}</article></main>",
    "<div><div><article data-main>{}</article></div></div>", '<div class="wrapper"><div id="main" data-main>{}</div></div>', "<div><section data-main>{}</section></div>", "<div data-main>{}</div>",
    *(f'<div class="{name}" data-main>{{}}</div>' for name in MAIN_NAMES),
]


def _mixed(number: int) -> str:
    """A page with an article of random parts, some of which don't belong to it."""
    rng = random.Random(number)
    fill = lambda part: part.format(*rng.sample(SENTENCES, 2), *sorted(rng.sample(SENTENCES, 2), key=len))
    parts = [*rng.choices(TEXT_PARTS, k=rng.randrange(2, 7)), *rng.choices(OTHER_PARTS, k=rng.randrange(5)), TEXT_PARTS[number % 3]]
    rng.shuffle(parts)
    article = "<h1>{2}</h1>" * (number % 4 > 0) + "".join(parts) if number % 9 else "{0} {1}<br>{3} {1}" + rng.choice(OTHER_PARTS)
    beside = "".join(rng.choices(OTHER_PARTS, k=number % 3))
    return f"<html><body>{fill(rng.choice(PAGE_HEADS))}{FRAMES[number % len(FRAMES)].format(fill(article))}{fill(beside)}{fill(rng.choice(PAGE_FEET))}</body></html>"


LABELLED_PAGES = [
    *(_mixed(number) for number in range(100)),
    *(_site(number, other) for number, other in enumerate(OTHER_NAMES)),
    """<html><body><header class="site-header"><a href="/">Daily Post</a><p>News since 1902</p></header>
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li><li><a href="/c">Sport</a></li></ul></nav>
    <article data-main><h1>River levels fall after dry spring</h1><p>The river has dropped by two metres since March, and boats can no longer pass the old bridge.</p>
    <p>Fishermen say they have not seen anything like it.</p><ul><li>Ferries stop at noon.</li><li>Swimming is allowed again.</li></ul><p>Rain is due.</p></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Ten walks for the weekend</a></li><li><a href="/2">Bread without yeast</a></li></ul></aside>
    <footer><p>All rights reserved. <a href="/terms">Terms</a> <a href="/privacy">Privacy</a></p></footer></body></html>""",
    """<html><body><div id="cookie-notice">We use cookies to improve this site. <button>Accept</button></div>
    <div id="menu"><a href="/">Start</a> <a href="/blog">Blog</a> <a href="/about">About</a></div>
    <div class="post-content" data-main><h2>Repairing a wooden chair</h2><p>Take the legs off first. Old glue comes away with warm water and a little patience.</p>
    <blockquote>Never force a joint.</blockquote><p>Then let the wood dry for a day before you glue it again, and hold it with a strap.</p><p>See <a href="/glue">the list of glues</a>.</p></div>
    <div class="ad">Buy new chairs now. Half price until Sunday.</div>
    <div class="comments"><h3>3 comments</h3><div class="comment"><p>Thanks, this saved my grandmother's chair!</p></div><div class="comment"><p>I would use screws instead, they hold for longer.</p></div></div>
    <div id="footer">Contact us by mail</div></body></html>""",
    """<html><body><div class="ad">Cheap flights to the coast every day.</div><nav><a href="/x">Topics</a><a href="/y">Authors</a></nav>
    <main><article data-main><header><h1>Why bees dance</h1></header><p>A bee that has found food runs in a figure of eight, and the angle tells the others where to fly.</p>
    <h2>Distance</h2><p>The longer the run, the farther the flowers are away.</p><p>Short.</p><table><tr><td>Run</td><td>Distance</td></tr></table></article>
    <section class="related"><h3>Related stories</h3><p><a href="/r1">How ants find home</a></p><p><a href="/r2">The sleep of whales</a></p></section>
    <form class="newsletter"><p>Get our letter every week.</p><label>Your address</label><input name="mail"></form></main><footer>Made in Bern. Imprint.</footer></body></html>""",
    """<html><body><div class="header banner">Town council</div><div class="navigation"><ul><li><a href="/">News</a></li><li><a href="/d">Dates</a></li></ul></div>
    <div class="wrapper"><div class="article-body" data-main><h1>New library opens</h1><p>The library on the market square opens on Monday at nine with a reading for children.</p><p>Entry is free for all who live in the town.</p>
    <div class="share" data-other><a href="/s">Share</a> <a href="/p">Print</a></div><p>It holds forty thousand books.</p></div>
    <div class="sidebar"><p>Opening hours of the town hall: weekdays from eight to four.</p><p><a href="/map">Map</a></p></div></div>
    <div class="promo advert"><p>Learn to drive in ten days with our school.</p></div><div class="footer"><p>Copyright of the council.</p></div></body></html>""",
    """<html><body><nav class="breadcrumb"><a href="/">Home</a> / <a href="/k">Kitchen</a></nav><main data-main><h1>Onion soup</h1>
    <p>Cut the onions into thin rings and fry them slowly in butter until they are brown.</p><ol><li>Add the stock.</li><li>Cook it for an hour.</li></ol><p>Serve with bread.</p><pre>4 onions</pre>
    <aside class="ads" data-other><p>Knives that stay sharp for ever, only this week.</p></aside><dl><dt>Time</dt><dd>Ninety minutes.</dd></dl></main>
    <section id="comments"><p>My family loved it, we will make this soup again soon.</p><form><p>Leave a reply</p><textarea></textarea></form></section>
    <div class="popup consent notice">This site stores data on your device. Read more about it here.</div><footer><ul><li><a href="/i">Imprint</a></li></ul><p>Text by our readers.</p></footer></body></html>""",
    """<html><body><div class="ad">Win a car today.</div><article data-main><h1>Match report</h1><p>The home side won by three goals to one.</p></article><footer>&copy; Sports desk. The best reports of the week.</footer></body></html>""",
    """<html><body><header><p>Welcome to the science pages, updated every morning.</p></header><div id="content" class="entry" data-main><p>Glass is neither a liquid nor quite a solid, and people argue about it still.</p><p>Its atoms sit without order.</p><figure><figcaption>Old window glass.</figcaption></figure></div>
    <div class="subscribe"><p>Subscribe for two francs a month and read everything.</p></div><div class="disclaimer notice"><p>Prices may change without notice at any time.</p></div></body></html>""",
    """<html><body data-main><h1>Notes on moss</h1><p>Moss has no roots. It drinks through its leaves.</p><p>It grows on the north side.</p></body></html>""",
    """<body data-main><p>The ferry leaves at noon.</p><p>Bring your own food.</p><aside data-other><p>Hotels near the harbour.</p></aside></body>""",
]
