"""Synthetic HTML test pages that mimic the markup of common CMSs and CSS frameworks."""

from tests.llm.corpus import generate_text

TITLE, FIRST, SECOND, THIRD, CHATTER, PITCH = (
    " ".join(generate_text(seed, num_words).split())
    for seed, num_words in enumerate([8, 70, 45, 90, 120, 22], start=10)
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(7))
    + "</ul>"
)
STORY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
STORY_LINES = [TITLE, FIRST, SECOND, THIRD]


def _linked(text: str) -> str:
    return " ".join(
        word if i % 3 else f'<a href="/wiki/{i}">{word}</a>'
        for i, word in enumerate(text.split())
    )


SITE_PAGES = {
    "a blog post whose topics are class names": (
        f"""<header id="masthead"><p class="site-title"><a href="/">A blog</a></p><nav>{NAV_LINKS_HTML}</nav></header>
        <div id="primary"><article class="post-7 post hentry category-legal tag-cookies tag-social-media">
        <h2 class="entry-title">{TITLE}</h2><div class="entry-content">{STORY}</div></article>
        <div id="comments"><ol class="comment-list"><li class="comment"><p>{CHATTER}</p></li></ol></div></div>
        <div id="secondary" class="widget-area"><h2>Archives</h2>{NAV_LINKS_HTML}</div><footer>{PITCH}</footer>""",
        STORY_LINES,
    ),
    "utility classes": (
        f"""<nav class="flex">{NAV_LINKS_HTML}</nav><div class="relative overflow-hidden"><article class="prose mx-auto">
        <h1 class="text-3xl">{TITLE}</h1><p>{FIRST}</p><div class="overflow-x-hidden"><p>{SECOND}</p></div>
        <p class="print:hidden">{THIRD}</p><p class="hidden">{PITCH}</p></article></div><footer>{PITCH}</footer>""",
        STORY_LINES,
    ),
    "a body marked for subscribers": (
        f"""<div class="site-nav">{NAV_LINKS_HTML}</div><main><article><h1>{TITLE}</h1>
        <div class="article-body paywall">{STORY}</div><div class="paywall-prompt"><p>{PITCH}</p></div></article></main>
        <footer>{NAV_LINKS_HTML}</footer>""",
        STORY_LINES,
    ),
    "microdata": (
        f"""<div class="menu">{NAV_LINKS_HTML}</div><div itemscope><h1 itemprop="headline">{TITLE}</h1>
        <div class="js-share-selection" itemprop="articleBody">{STORY}</div>
        <div itemprop="comment"><p>{CHATTER}</p></div></div><div class="footer">{PITCH}</div>""",
        STORY_LINES,
    ),
    "classes that tell what a box has or lacks": (
        f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1><div class="copy has-ads no-comments"><p>{FIRST}</p>
        <div class="ad">{PITCH}</div><p>{SECOND}</p><p>{THIRD}</p></div></article><footer>{PITCH}</footer>""",
        STORY_LINES,
    ),
    "media with texts for old browsers": (
        f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1><p>{FIRST}</p>
        <video controls><source src="a.mp4">Your browser cannot play this video.</video><p>{SECOND}</p>
        <canvas><p>{PITCH}</p></canvas><p>{THIRD}<audio src="a.ogg">No sound here.</audio></p></article>""",
        STORY_LINES,
    ),
    "a manual whose sections are named after their headings": (
        f"""<nav class="side-nav">{NAV_LINKS_HTML}</nav><div role="main"><section id="user-guide"><h1>{TITLE}</h1><p>{FIRST}</p>
        <section id="cookies"><h2>Cookies<a class="headerlink" aria-hidden="true" href="#cookies">#</a></h2>
        <p>{SECOND}</p></section><section id="search-and-login"><h2>Search and login</h2><p>{THIRD}</p></section>
        </section></div><footer>{PITCH}</footer>""",
        [TITLE, FIRST, "Cookies", SECOND, "Search and login", THIRD],
    ),
    "texts for screen readers": (
        f"""<a class="skip-link sr-only" href="#main">Skip to content</a><nav>{NAV_LINKS_HTML}</nav><main id="main"><article>
        <h1>{TITLE}</h1><p>{FIRST}<span class="sr-only"> (opens a new window)</span></p><p>{SECOND}</p>
        <p><span class="screen-reader-text">Last paragraph: </span>{THIRD}</p></article></main>""",
        STORY_LINES,
    ),
    "an open consent dialog in front of the page": (
        f"""<div id="app" aria-hidden="true"><nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1>{STORY}</article></div>
        <div role="dialog"><h1>Your choices</h1><p>{CHATTER}</p><button>Accept</button></div>""",
        STORY_LINES,
    ),
    "a table layout with line breaks for paragraphs": (
        f"""<table><tr><td colspan=2><a href="/">Home</a> | <a href="/a">About</a> | <a href="/b">Links</a></tr>
        <tr><td width=120>{NAV_LINKS_HTML}<td><h1>{TITLE}</h1><font size=2>{FIRST}<br><br>{SECOND}<br><br>{THIRD}</font></tr>
        </table><center><a href="/terms">Terms</a></center>""",
        STORY_LINES,
    ),
    "teasers of other articles below": (
        f"""<header><nav>{NAV_LINKS_HTML}</nav></header><main><article><h1>{TITLE}</h1>{STORY}</article>
        <section><h2>Read next</h2>{f'<article><h3><a href="/n">Another story</a></h3><p>{PITCH}</p></article>' * 4}
        </section></main>""",
        STORY_LINES,
    ),
    "an encyclopedia with many links in its sentences": (
        f"""<div id="panel" role="navigation">{NAV_LINKS_HTML}</div><div id="content"><h1>{TITLE}</h1><div id="bodyContent">
        <div class="parser-output"><p>{_linked(FIRST)}</p><div class="heading"><h2 id="History">History</h2></div>
        <p>{_linked(SECOND)}</p><p>{_linked(THIRD)}</p><div role="navigation">{NAV_LINKS_HTML}</div></div></div></div>
        <div id="footer">{PITCH}</div>""",
        [TITLE, FIRST, "History", SECOND, THIRD],
    ),
    "generated class names and a box around every paragraph": (
        f"""<div class="a b"><div class="l m">{NAV_LINKS_HTML}</div><article><div class="l"><section><div><div class="gn go">
        <h1 class="pw hs">{TITLE}</h1></div>{STORY.replace("<p>", "<div><div><p>").replace("</p>", "</div></div>")}
        </div></section></div></article><div class="ab cb"><h2>More from us</h2>{NAV_LINKS_HTML}</div></div>""",
        STORY_LINES,
    ),
    "a blog whose posts stand in a widget": (
        f"""<div class="widget Header"><h1><a href="/">A blog</a></h1></div><div class="widget Blog"><div class="post">
        <h3 class="post-title">{TITLE}</h3><div class="post-body">{FIRST}<br><br>{SECOND}<br><br>{THIRD}</div></div>
        <div class="comments"><p>{CHATTER}</p></div></div><div class="widget Profile"><h2>Me</h2>{PITCH}</div>""",
        STORY_LINES,
    ),
    "a page builder that calls every part a widget": (
        f"""<nav>{NAV_LINKS_HTML}</nav><div class="builder"><div class="builder-widget builder-widget-heading"><h1>{TITLE}</h1>
        </div><div class="builder-widget"><div class="builder-widget-container">{STORY}</div></div>
        <div class="builder-widget builder-widget-sidebar"><p>{PITCH}</p></div></div>""",
        STORY_LINES,
    ),
    "a title in a banner above two columns": (
        f"""<nav class="navbar">{NAV_LINKS_HTML}</nav><main><div class="page-header"><h1>{TITLE}</h1></div><div class="row">
        <div class="col-md-8">{STORY}</div><div class="col-md-4"><h4>Archive</h4>{NAV_LINKS_HTML}</div></div></main>
        <footer>{PITCH}</footer>""",
        STORY_LINES,
    ),
    "a body cut in two by an advert and a sign-up box": (
        f"""<header>{NAV_LINKS_HTML}</header><div class="story"><h1>{TITLE}</h1><div class="story-text"><p>{FIRST}</p></div>
        <div id="div-gpt-ad-17"><span>Advertisement</span></div><div class="newsletter-box"><h3>Stay informed</h3>
        <p>{PITCH}</p></div><div class="story-text"><p>{SECOND}</p><p>{THIRD}</p></div></div>""",
        STORY_LINES,
    ),
    "a recipe of short lines": (
        f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1><h2 class="section-header">Ingredients</h2>
        <ul><li>2 eggs</li><li>Salt</li></ul><section><header><h2>Steps</h2></header><ol><li>{SECOND}</li>
        <li>Serve.</li></ol></section></article><aside>{CHATTER}</aside>""",
        [TITLE, "Ingredients", "2 eggs", "Salt", "Steps", SECOND, "Serve."],
    ),
}
