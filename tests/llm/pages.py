"""Hand-written HTML pages paired with their expected main text blocks. All sites, stories and ads are fictional."""

FIRST_PARAGRAPH = "The river rose two metres overnight, and the old bridge was closed at dawn. Nobody was hurt, officials said."
SECOND_PARAGRAPH = "Engineers expect to reopen it on Friday, once the piers have been inspected. Buses are diverted until then."
THIRD_PARAGRAPH = "Shops on the far bank report that trade has halved, and the school has moved its lessons to the town hall."
READER_COMMENT = "I have lived here for forty years, and the council has promised a new bridge in every single one of them."
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "Weather")
)


def _make_article_case(
    extra_html: str = "", extra_blocks: tuple[str, ...] = (), attributes: str = ""
) -> tuple[str, list[str]]:
    article = f"<article {attributes}><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{extra_html}<p>{SECOND_PARAGRAPH}</p></article>"
    page = f"<html><body><nav><ul>{LINKS}</ul></nav>{article}<footer>Imprint</footer></body></html>"
    return page, ["Flood", FIRST_PARAGRAPH, *extra_blocks, SECOND_PARAGRAPH]


MISLEADING_MARKUP_CASES = {
    "state class": _make_article_case(attributes='class="post has-comments"'),
    "topic classes": _make_article_case(
        attributes='class="post category-social tag-search"'
    ),
    "unclear class": _make_article_case(
        attributes='class="legal-analysis comments-open ad-free"'
    ),
    "section anchor": _make_article_case(
        f'<section id="social-impact"><h2>Impact</h2><p>{THIRD_PARAGRAPH}</section>',
        ("Impact", THIRD_PARAGRAPH),
    ),
    "section of a paper": _make_article_case(
        f'<section id="discussion"><h2>Debate</h2><p>{THIRD_PARAGRAPH}</section>',
        ("Debate", THIRD_PARAGRAPH),
    ),
    "heading anchor": _make_article_case(
        '<h2 id="legal-background">Legal background</h2>', ("Legal background",)
    ),
    "list of links": _make_article_case(
        '<ul><li><a href="/a">Report</a><li><a href="/b">A map</a></ul>',
        ("Report", "A map"),
    ),
    "coloured code": _make_article_case(
        '<pre><code>x = 1 <span class="comment"># one</span></code></pre>',
        ("x = 1 # one",),
    ),
    "advert slot": _make_article_case(
        '<ins class="adsbygoogle">Cheap flights, book today.</ins>'
    ),
    "advert span": _make_article_case('<span class="advert">Buy shoes now.</span>'),
    "sponsored link": _make_article_case(
        '<p><a class="sponsored" href="/x">Ten tricks that banks hate</a></p>'
    ),
    "custom notice": _make_article_case(
        '<cookie-notice class="cookie-consent">We use cookies. Accept them?</cookie-notice>'
    ),
    "custom advert": _make_article_case(
        "<amp-ad><div>Win a car, enter now.</div></amp-ad>"
    ),
    "advert in a sentence": _make_article_case(
        '<p>The ferry <span class="ad">Buy <span>shoes</span>!</span>runs hourly.</p>',
        ("The ferry runs hourly.",),
    ),
    "unended advert": _make_article_case(
        f'<p>The ferry runs.<span class="ad">Buy shoes<p>{THIRD_PARAGRAPH}',
        ("The ferry runs.", THIRD_PARAGRAPH),
    ),
    "bare text": (
        f"{FIRST_PARAGRAPH}\n {SECOND_PARAGRAPH}",
        [f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"],
    ),
    "bare words": ("Just a few words", ["Just a few words"]),
    "one paragraph": (f"<p>{FIRST_PARAGRAPH}</p>", [FIRST_PARAGRAPH]),
}


def _make_wrapped_article_case(prefix: str, suffix: str = "") -> tuple[str, list[str]]:
    return (
        f"{prefix}<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>{suffix}",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    )


_MENU = f"<nav><ul>{LINKS}</ul></nav>"
_TEASERS = (
    f'<article class="teaser"><h3><a href="/t">Shops suffer</a></h3><p>{THIRD_PARAGRAPH}</p></article>'
    * 2
)
_CHINESE = [
    "洪水",
    "河水一夜之间上涨了两米，老桥在黎明时关闭。",
    "工程师预计星期五重新开放。",
]

HTML_EDGE_CASES = {
    "video fallback": _make_article_case(
        '<video src="v.mp4">Your browser does not support video.</video>'
    ),
    "audio fallback": _make_article_case(
        '<audio src="a.mp3"><p>Your browser cannot play this, sorry.</p></audio>'
    ),
    "canvas fallback": _make_article_case(
        "<canvas>Please upgrade your browser.</canvas>"
    ),
    "suggestions": _make_article_case(
        '<input list="d"><datalist id="d"><option>Mill Lane<option>Quay</datalist>'
    ),
    "field without a form": _make_article_case(
        '<div><label for="e">Your email address</label><input id="e"></div>'
    ),
    "closed dialog": _make_article_case(
        "<dialog><p>Please turn off your ad blocker, or subscribe.</p></dialog>"
    ),
    "permalink": _make_article_case(
        '<h2>Next<a class="headerlink" aria-hidden="true" href="#n">¶</a></h2>',
        ("Next",),
    ),
    "icon font": _make_article_case(
        '<p><i class="icons" aria-hidden="true">event</i>On Friday.</p>',
        ("On Friday.",),
    ),
    "read aloud only": _make_article_case(
        '<p>See it<span class="sr-only"> (opens a tab)</span>.</p>', ("See it.",)
    ),
    "labelled advert": _make_article_case(
        '<div class="x1" aria-label="Advertisement"><p>Cheap flights, book today.</p></div>'
    ),
    "advert by its data": _make_article_case(
        '<div data-ad-slot="7"><p>Cheap flights, book today.</p></div>'
    ),
    "component name": _make_article_case(
        '<div class="x2" data-testid="newsletter-signup"><p>Our letter, daily.</p></div>'
    ),
    "run-together name": _make_article_case(
        '<div class="cookiebanner"><p>We use cookies. Accept them?</p></div>'
    ),
    "advertising": _make_article_case(
        '<div class="advertising"><p>Cheap flights, book today.</p></div>'
    ),
    "responses": _make_article_case(
        f'<section class="responses"><h3>Responses</h3><div><p>{READER_COMMENT}</p></div></section>'
    ),
    "typed comment": _make_article_case(
        f'<div itemscope itemtype="https://schema.org/Comment"><p>{READER_COMMENT}</p></div>'
    ),
    "commentary": _make_article_case(attributes='class="commentary"'),
    "nested list": _make_article_case(
        "<ul><li>Roads<ul><li>Mill Lane<li>Quay</ul></ul>",
        ("Roads", "Mill Lane", "Quay"),
    ),
    "folded part": _make_article_case(
        f"<details><summary>More</summary><p>{THIRD_PARAGRAPH}</p></details>",
        ("More", THIRD_PARAGRAPH),
    ),
    "section header": _make_article_case(
        f"<section><header><h2>Trade</h2></header><p>{THIRD_PARAGRAPH}</p></section>",
        ("Trade", THIRD_PARAGRAPH),
    ),
    "named heading": _make_article_case(
        f'<h2 class="section-header">Trade</h2><p>{THIRD_PARAGRAPH}</p>',
        ("Trade", THIRD_PARAGRAPH),
    ),
    "unended anchor": _make_wrapped_article_case(
        f'<div><ul>{LINKS}</ul></div><a name="top"><div>', "</div>"
    ),
    "unended link": _make_wrapped_article_case(
        '<div><ul><li><a href="/">Home<li><a href="/n">News</ul></div><div>', "</div>"
    ),
    "skip link": _make_wrapped_article_case(
        f'<body><a class="skip-link" href="#m">Skip to content</a>{_MENU}<main id="m">',
        "</main>",
    ),
    "body named for its sidebar": _make_wrapped_article_case(
        f'<body class="sidebar-left cookie-banner">{_MENU}<div>', "</div>"
    ),
    "wrapper named for both": _make_wrapped_article_case(
        f'{_MENU}<div class="content-sidebar-wrap"><div>',
        f"</div><aside><p>{READER_COMMENT}</p></aside></div>",
    ),
    "behind a paywall": _make_wrapped_article_case(
        f'{_MENU}<article><div class="article-body paywall">', "</div></article>"
    ),
    "sponsored article": _make_article_case(attributes='class="post sponsored"'),
    "teasers": _make_wrapped_article_case(
        f"{_MENU}<main><article>",
        f"</article><section><h2>More</h2>{_TEASERS}</section></main>",
    ),
    "no spaces": (
        "{}<article><h1>{}</h1><p>{}<p>{}</article><footer>版权</footer>".format(
            _MENU, *_CHINESE
        ),
        _CHINESE,
    ),
}

SITE_LAYOUT_CASES = {
    "blog": (
        f"""<body class="single single-post has-sidebar"><div id="page" class="site"><header id="masthead">
        <p class="site-title"><a href="/">River Notes</a></p><nav id="site-navigation"><ul>{LINKS}</ul></nav></header>
        <div id="content" class="site-content"><main id="main"><article id="post-7" class="post-7 post type-post">
        <header class="entry-header"><h1 class="entry-title">High water</h1></header><div class="entry-content">
        <p>{FIRST_PARAGRAPH}</p><figure><img src="b.jpg"><figcaption>The bridge at noon.</figcaption></figure><p>{SECOND_PARAGRAPH}</p>
        <div class="sharedaddy sd-sharing"><h3>Share this:</h3><ul>{LINKS}</ul></div></div>
        <footer class="entry-footer">Posted in <a href="/c">Town</a></footer></article>
        <div id="comments" class="comments-area"><h2>One thought</h2><ol class="comment-list"><li class="comment">
        <article class="comment-body"><div class="comment-content"><p>{READER_COMMENT}</p></div></article></ol></div></main>
        <aside id="secondary" class="widget-area"><section class="widget"><h2>About</h2><p>A blog.</section></aside>
        </div><footer id="colophon">Proudly made at home</footer></div>""",
        ["High water", FIRST_PARAGRAPH, "The bridge at noon.", SECOND_PARAGRAPH],
    ),
    "documentation": (
        f"""<div class="related" role="navigation"><ul>{LINKS}</ul></div><div class="document"><div class="body"
        role="main"><section id="search-and-replace"><h1>Search and replace</h1><p>{FIRST_PARAGRAPH}</p><section id="form-fields">
        <h2>Form fields</h2><dl><dt>name</dt><dd>What the field is called.</dd></dl><div class="highlight">
        <pre>run --all</pre></div></section></section></div><div class="sphinxsidebar" role="navigation"><h3>Topics</h3>
        <ul>{LINKS}</ul></div></div><div class="footer">Built last night.</div>""",
        [
            "Search and replace",
            FIRST_PARAGRAPH,
            "Form fields",
            "name",
            "What the field is called.",
            "run --all",
        ],
    ),
    "page within a form": (
        f"""<body><form id="pageForm"><div id="topNav"><ul>{LINKS}</ul></div><div id="mainContent">
        <h1>Road closures</h1>
        <p>{FIRST_PARAGRAPH}</p><table><tr><th>Road<th>Until<tr><td>Mill Lane<td>Friday</table><p>{THIRD_PARAGRAPH}</p></div>
        <div id="footer">The council, 2024</div></form>""",
        [
            "Road closures",
            FIRST_PARAGRAPH,
            "Road",
            "Until",
            "Mill Lane",
            "Friday",
            THIRD_PARAGRAPH,
        ],
    ),
    "table layout": (
        f"""<body><table><tr><td><a href="/">Home</a><br><a href="/n">News</a><br><a href="/l">Links</a></td>
        <td><h1>Parish news</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}</td></tr></table>
        <center><a href="/top">Top</a> | <a href="/mail">Webmaster</a></center>""",
        ["Parish news", FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH],
    ),
    "newspaper": (
        f"""<body><div class="ConsentBanner_root">We and our partners store data on your device.</div>
        <header role="banner"><ul>{LINKS}</ul></header><main><article><header><h1>Town cut in two</h1>
        <p class="standfirst">A week of rain has closed the only crossing.</p></header><div class="article__body">
        <p>{FIRST_PARAGRAPH}</p><div id="div-gpt-ad-123">Advertisement</div><blockquote><p>We are coping.</p></blockquote>
        <aside class="article__related"><h3>Read more</h3><ul>{LINKS}</ul></aside><p>{SECOND_PARAGRAPH}</p>
        <div class="newsletter-promo"><p>Get the day's headlines in your inbox, every morning, for free.</p></div>
        <p>{THIRD_PARAGRAPH}</p></div></article><section class="most-read"><h2>Most read</h2><ol>{LINKS}</ol></section></main>""",
        [
            "Town cut in two",
            "A week of rain has closed the only crossing.",
            FIRST_PARAGRAPH,
            "We are coping.",
            SECOND_PARAGRAPH,
            THIRD_PARAGRAPH,
        ],
    ),
    "utility classes": (
        f"""<body><div id="root"><div class="flex px-4"><a href="/">Logo</a><a href="/p">Pricing</a></div>
        <div class="mx-auto max-w-2xl"><h1 class="text-3xl">Our week</h1><p class="mt-4 text-lg">{FIRST_PARAGRAPH}</p>
        <h2 class="mt-8">Next</h2><p class="mt-4 text-lg">{SECOND_PARAGRAPH}</p></div>
        <div class="border-t py-8"><a href="/t">Terms</a> <a href="/p">Privacy</a></div></div>""",
        ["Our week", FIRST_PARAGRAPH, "Next", SECOND_PARAGRAPH],
    ),
    "encyclopedia": (
        f"""<body><a class="jump-link" href="#b">Jump to content</a><div id="panel"><nav><ul>{LINKS}</ul></nav></div>
        <main id="content"><header class="titlebar"><h1>Old Bridge</h1></header><div id="bodyContent"><div>
        <p>{FIRST_PARAGRAPH}</p><div id="toc" class="toc"><h2>Contents</h2><ul>{LINKS}</ul></div><h2>History</h2><p>{SECOND_PARAGRAPH}</p>
        <h2>Trade</h2><p>{THIRD_PARAGRAPH}</p></div></div></main><footer><ul><li>Last edited in May.</ul></footer>""",
        [
            "Old Bridge",
            FIRST_PARAGRAPH,
            "History",
            SECOND_PARAGRAPH,
            "Trade",
            THIRD_PARAGRAPH,
        ],
    ),
    "title above the article": (
        f"""<body><header><ul>{LINKS}</ul></header><main><div class="hero"><h1>After the flood</h1></div>
        <article class="prose"><p>{FIRST_PARAGRAPH}</p><h2><a href="#next">What comes next</a></h2><p>{SECOND_PARAGRAPH}</p></article>
        <div id="disqus_thread"><p>{READER_COMMENT}</p></div></main><footer>Made up by us</footer>""",
        ["After the flood", FIRST_PARAGRAPH, "What comes next", SECOND_PARAGRAPH],
    ),
    "live report": (
        f"""<body><nav><ul>{LINKS}</ul></nav><main><h1>The flood, live</h1><article><h2>Dawn</h2><p>{FIRST_PARAGRAPH}</p>
        </article><article><h2>Noon</h2><p>{SECOND_PARAGRAPH}</p></article><div class="adbox">Boots on sale</div><article>
        <h2>Dusk</h2><p>{THIRD_PARAGRAPH}</p></article></main><div class="sitefooter">Contact the desk</div>""",
        [
            "The flood, live",
            "Dawn",
            FIRST_PARAGRAPH,
            "Noon",
            SECOND_PARAGRAPH,
            "Dusk",
            THIRD_PARAGRAPH,
        ],
    ),
    "magazine": (
        f"""<body><div class="topnav">{LINKS}</div><article><h1>Wet feet</h1><section><p>{FIRST_PARAGRAPH}</p><figure>
        <video controls>No video here.</video><figcaption>The quay.</figcaption></figure></section><section>
        <h2><a href="/shops">The shops</a></h2><p>{THIRD_PARAGRAPH}</p></section></article><div class="x9"><h2>The author</h2>
        <p>{READER_COMMENT}</p></div><div role="dialog" aria-label="Privacy"><p>We value your privacy.</p></div>""",
        ["Wet feet", FIRST_PARAGRAPH, "The quay.", "The shops", THIRD_PARAGRAPH],
    ),
    "recipe": (
        f"""<body><nav class="navbar"><ul>{LINKS}</ul></nav><main><h1>Oat cookies</h1><p>{THIRD_PARAGRAPH}</p>
        <div class="cookie-ingredients"><h2>You need</h2><ul><li>200 g oats<li>100 g butter</ul></div>
        <ol><li>Melt the butter, and stir in the oats.<li>Bake for ten minutes.</ol>
        <form class="rating"><label>Rate this recipe</label></form></main><footer>All rights reserved.</footer>""",
        ["Oat cookies", THIRD_PARAGRAPH, "You need", "200 g oats", "100 g butter"]
        + ["Melt the butter, and stir in the oats.", "Bake for ten minutes."],
    ),
}
