"""Labelled web pages from which the main-text model learns.

The pages are made up for training. ``data-label`` marks an element and all in
it as ``main`` (part of the article) or ``rest``, until an element inside says
otherwise; a page starts as ``rest``.
"""

_WORDS = ("The river rose in the night and the lower town woke to water in its cellars. Boats were tied to lamp posts, and "
          "the baker carried bread across a plank. By noon the engineers had opened the old sluice, which nobody had touched "
          "for thirty years. It held. People stood on the bridge and watched the level fall, a hand's width each hour.")

LABELLED_PAGES = [
    f"""<html><head><title>River</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li>
    <li><a href="/s">Sport</a></li></ul></nav><div class="ad">Buy two boats and get one free today.</div>
    <article data-label="main"><h1>High water</h1><p>{_WORDS}</p><p>It held.</p><p>{_WORDS}</p><p>Nobody was hurt.</p>
    <p>{_WORDS}</p><p>More tomorrow.</p></article>
    <footer>&copy; River Post. All rights reserved.</footer></body></html>""",
    f"""<html><body><header class="site-header"><a href="/">The Post</a><p>Independent since 1911</p></header>
    <div class="menu"><ul><li><a href="/a">World</a></li><li><a href="/b">Money</a></li></ul></div>
    <main data-label="main"><article><h1>A quiet vote</h1><p>{_WORDS}</p><h2>What comes next</h2><p>{_WORDS}</p>
    <ul><li>The count ends on Friday.</li><li>The court may be asked.</li></ul><blockquote>We wait.</blockquote><p>{_WORDS}</p>
    <aside class="related" data-label="rest"><h3>Related</h3><ul><li><a href="/x">An older vote</a></li></ul></aside></article></main>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Ten storms</a></li><li><a href="/2">A lost dog</a></li></ul></aside>
    <section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>I was there and it was loud.</p></div>
    <div class="comment"><p>Good piece, thank you for it.</p></div></section><footer><p>Contact us</p></footer></body></html>""",
    f"""<html><body><div class="cookie notice"><p>We use cookies. By staying you agree to them.</p><button>Accept</button></div>
    <div id="header"><h2>Garden notes</h2></div><div id="nav"><a href="/">Start</a> <a href="/p">Plants</a></div>
    <div id="content" class="post content" data-label="main"><h1>Moving a rose</h1><p>{_WORDS}</p><p>{_WORDS}</p>
    <table><tr><td>Month</td><td>Work</td></tr><tr><td>March</td><td>Prune</td></tr></table><pre>dig; water; wait</pre>
    <div class="share social" data-label="rest"><a href="/f">Share this</a></div><p>Wait a year.</p></div>
    <form class="newsletter"><label>Your address</label><p>Get our letter each week.</p><button>Send</button></form>
    <div id="footer"><p>Made in a shed.</p><a href="/i">Imprint</a></div></body></html>""",
    f"""<html><body><div class="banner advert sponsored"><p>Cheap flights, this week only. Book now.</p></div>
    <div class="wrapper"><div class="article-body entry" data-label="main"><h1>On bread</h1><p>{_WORDS}</p><p>Salt last.</p>
    <figure><figcaption>A loaf</figcaption></figure><ol><li>Mix.</li><li>Rest.</li></ol><p>{_WORDS}</p><dl><dt>Crumb</dt><dd>The inside.</dd></dl></div>
    <div class="sidebar widget"><p>About the author: bakes and writes.</p></div><div class="promo ad"><p>Our new oven is here.</p></div>
    <div class="comments-area"><ol><li><p>My loaf came out flat, what now?</p></li><li><p>More water.</p></li></ol></div></div>
    <div class="breadcrumbs"><a href="/">Home</a></div><footer class="footer"><ul><li><a href="/t">Terms</a></li></ul></footer></body></html>""",
    f"""<html><body><header><nav><a href="/">Home</a></nav></header><article data-label="main"><h1>Salt roads</h1><p>{_WORDS}</p>
    <aside class="sidebar" data-label="rest"><h3>In brief</h3><p>Three mines are still open to visitors.</p></aside><p>{_WORDS}</p>
    <div class="notice" data-label="rest"><p>This page uses cookies to count its readers.</p></div><p>It paid for the bridge.</p>
    <form class="subscribe" data-label="rest"><p>Write to us and we answer each letter.</p><label>Name</label><button>Send</button></form>
    <p>{_WORDS}</p><section class="comments" data-label="rest"><h2>Comments</h2><div class="comment"><p>My uncle drove that road for years.</p></div></section>
    <footer data-label="rest"><p>Printed in the old town. All rights reserved.</p><a href="/i">Imprint</a></footer></article></body></html>""",
    f"""<html><body><main data-label="main"><nav class="menu" data-label="rest"><ul><li><a href="/a">All parts</a></li></ul></nav>
    <h1>Night trains</h1><p>{_WORDS}</p><div class="advert" data-label="rest"><p>Sleep well on our new mattress, now cheaper.</p></div>
    <p>{_WORDS}</p><form data-label="rest"><p>Sign up for the timetable by post.</p><button>Sign up</button></form><p>One line is left.</p>
    <aside data-label="rest"><p>The author has taken every train in this list.</p></aside><p>{_WORDS}</p>
    <div class="cookie-notice" data-label="rest"><p>Your visit is counted without your name.</p></div>
    <footer class="article-footer" data-label="rest"><p>First printed in the spring issue.</p></footer></main></body></html>""",
]
