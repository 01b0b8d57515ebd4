"""Labelled pages that the main-text field is trained on.

The pages are put together from labelled parts, so that every kind of part
occurs beside many others.  ``{}`` is filled with made-up text; what stands
inside ``data-main="yes"`` is main text and everything else is not.
"""

from __future__ import annotations

import numpy as np

TOPS = (
    '<header><a href="/">{3}</a><p>{6}</p></header>',
    '<div id="header"><h1>{2}</h1><div class="tagline">{7}</div></div>',
    '<div class="banner top-bar">{4}</div>',
    "",
)
MENUS = (
    '<nav><ul><li><a href="/a">{1}</a></li><li><a href="/b">{2}</a></li><li><a href="/c">{1}</a></li></ul></nav>',
    '<div class="menu navigation"><a href="/a">{1}</a> <a href="/b">{2}</a></div>',
    '<ul id="nav" role="navigation"><li><a href="/a">{2}</a></li><li><a href="/b">{1}</a></li></ul>',
    '<div class="breadcrumbs"><a href="/">{1}</a> / <a href="/x">{1}</a></div>',
)
EXTRAS = (
    '<div class="ad">{9}</div>',
    '<div class="ads advert sponsored"><p>{12}</p></div>',
    '<aside><h3>{2}</h3><p>{20}</p></aside>',
    '<div id="sidebar" class="widget"><h4>{2}</h4><p>{15}</p><ul><li><a href="/r">{5}</a></li></ul></div>',
    '<div class="cookie-notice" role="alert"><p>{14}</p><button>{1}</button></div>',
    '<div class="notice message">{10}</div>',
    '<form action="/s"><label>{2}</label><input name="q"><button>{1}</button></form>',
    '<div class="newsletter subscribe popup"><form><p>{9}</p><select><option>{1}<option>{1}</select></form></div>',
    '<div class="related recommended"><h3>{2}</h3><ul><li><a href="/r">{6}</a></li></ul></div>',
    '<div class="share social"><a href="#">{1}</a><a href="#">{1}</a></div>',
    "",
)
ARTICLES = (
    '<article data-main="yes"><h1>{8}</h1>%s</article>',
    '<main><article data-main="yes"><h2>{5}</h2>%s</article></main>',
    '<main data-main="yes"><h1>{6}</h1>%s</main>',
    '<div class="content" data-main="yes"><h1>{6}</h1>%s</div>',
    '<div id="main-content"><div class="post entry" data-main="yes"><h2>{7}</h2>%s</div></div>',
    '<section class="story article-body text" data-main="yes">%s</section>',
    '<div data-main="yes"><h1>{5}</h1>%s</div>',
)
BODIES = (
    "<p>{40}</p><p>{1}</p><p>{60}</p>",
    "<p><b>{30}<br><p>{3}</p><p>{25}</p><p>{1}.</p>",
    "<p>{50}</p><h2>{3}</h2><p>{30}</p><ul><li>{4}</li><li>{9}</li></ul><p>{20}</p>",
    '<p>{15}</p><blockquote>{12}</blockquote><pre>{8}</pre><p>{2} <a href="/z">{2}</a> {9}</p>',
    "<p>{1}</p>",
    "<div>{35}</div><div>{2}</div><table><tr><td>{1}<td>{2}</table>",
    '<p>{33}</p><figure><img src="a.png"><figcaption>{6}</figcaption></figure><p>{18}</p>',
)
# Parts inside an article that do not belong to its text.
INSERTS = (
    '<div class="ad" data-main="no">{8}</div>',
    '<aside data-main="no">{12}</aside>',
    '<div class="comments" data-main="no"><p>{20}</p><p>{9}</p></div>',
    '<nav data-main="no"><a href="#a">{2}</a></nav>',
    '<form data-main="no"><p>{6}</p><button>{1}</button></form>',
    '<footer data-main="no">{5}</footer>',
    '<div class="share buttons" data-main="no"><a href="#">{1}</a></div>',
    "", "", "", "",
)
COMMENTS = (
    '<section id="comments"><h3>{1}</h3><div class="comment reply"><p>{25}</p></div><div class="comment"><p>{4}</p></div></section>',
    '<div class="discussion responses"><ol><li>{18}</li><li>{7}</li></ol></div>',
    "", "",
)
ENDS = (
    "<footer>&copy; {2} &middot; {9}</footer>",
    '<div id="footer" class="footer"><p>&copy; {3}</p><a href="/i">{1}</a></div>',
    '<div class="copyright legal">{8}</div>',
)


def labelled_pages(count: int = 250, seed: int = 0) -> list[str]:
    """Pages for training, the same for the same arguments."""
    rng = np.random.default_rng(seed)

    def fill(part: str) -> str:
        pieces = part.split("{")
        out = [pieces[0]]
        for piece in pieces[1:]:
            words, rest = piece.split("}", 1)
            length = rng.integers(2, 11, size=max(1, round(int(words) * rng.uniform(0.4, 1.8))))
            out.append(" ".join("".join(chr(97 + c) for c in rng.integers(0, 26, size=n)) for n in length) + rest)
        return "".join(out)

    def one(parts: tuple[str, ...]) -> str:
        return parts[rng.integers(len(parts))]

    pages = []
    for _ in range(count):
        body = one(BODIES) + one(INSERTS) + one(BODIES) + one(INSERTS)
        parts = [one(TOPS), one(MENUS), one(EXTRAS), one(ARTICLES) % body, one(EXTRAS), one(COMMENTS), one(ENDS)]
        pages.append("<html><head><title>x</title></head><body>" + fill("".join(parts)) + "</body></html>")
    return pages
