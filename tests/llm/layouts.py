"""Hand-written page layouts modeled on common site types, separate from the classifier's training pages.

``[+30]`` is a placeholder for 30 article words and ``[-30]`` for 30 boilerplate words. All content is synthetic.
"""

import re

_MENU = "<ul class=menu>" + "<li class=menu-item><a href=/>[-2]</a></li>" * 6 + "</ul>"
_LINKS = "<ul>" + "<li><a href=/>[-2]</a></li>" * 5 + "</ul>"

LAYOUTS = {
    "blog theme": f"""
        <div class=site-container><header class=site-header><p class=site-title><a href=/>[-2]</a></p>
        <p class=site-description>[-6]</p></header><nav class=nav-primary>{_MENU}</nav>
        <div class=site-inner><div class=content-sidebar-wrap><main class=content>
        <article class="post type-post category-travel">
        <header class=entry-header><h1 class=entry-title>[+7]</h1></header>
        <div class=entry-content><p>[+54]</p><p>[+31] <a href=/>[+3]</a> [+12]</p><h2>[+4]</h2><p>[+77]</p>
        <ul><li>[+9]</li><li>[+6]</li></ul><p>[+18]</p></div>
        <footer class=entry-footer><p>[-2] <a href=/>[-1]</a>, <a href=/>[-1]</a></p></footer></article>
        <div id=comments><h3>[-2]</h3><ol><li><article><p><a href=/>[-2]</a> [-1]</p><p>[-38]</p></article>
        <li><article><p><a href=/>[-2]</a> [-1]</p><p>[-11]</p></article></ol></div></main>
        <aside class=sidebar><section class=widget><h4>[-2]</h4><p>[-41]</p></section>
        <section class=widget><h4>[-2]</h4>{_MENU}</section></aside></div></div>
        <footer class=site-footer><p>[-9]</p></footer></div>""",
    "newspaper": f"""
        <div id=cookie-consent><p>[-44]</p><button>[-2]</button></div><div id=top>{_MENU}{_MENU}</div>
        <div class=container><div class=row><div class=col-8><div class=breadcrumbs><a href=/>[-1]</a></div>
        <h1>[+11]</h1><p class=lead>[+28]</p><div class=story-body><p>[+33]</p><p>[+21]</p><p>[+40]</p>
        <div class="ad ad-inline"><span>[-1]</span></div><p>[+25]</p><blockquote><p>[+19]</p></blockquote><p>[+8]</p>
        <p>[+36]</p></div><div class=share-tools><a href=/>[-1]</a> <a href=/>[-1]</a></div></div>
        <div class=col-4><h3>[-2]</h3><div class=card><a href=/>[-9]</a><p>[-17]</p></div>
        <div class=card><a href=/>[-8]</a><p>[-20]</p></div></div></div></div>
        <div id=bottom>{_MENU}<p>[-25]</p></div>""",
    "manual": f"""
        <div class=wy-grid-for-nav><nav class=wy-nav-side><form><input name=q></form>{_MENU}{_MENU}</nav>
        <section class=wy-nav-content-wrap><div class=wy-nav-content><div role=main class=document>
        <section id=search-options><h1>[+2]</h1><p>[+42]</p><section id=usage><h2>[+1]</h2><p>[+17]</p>
        <div class=highlight><pre>[+6] <span class=comment>[+5]</span></pre></div><p>[+58]</p></section>
        <section id=legal><h2>[+2]</h2><p>[+35]</p></section></section></div>
        <footer><a href=/>[-1]</a> <a href=/>[-1]</a><p>[-7]</p></footer></div></section></div>""",
    "encyclopedia": f"""
        <div id=content><h1 id=firstHeading>[+2]</h1><div id=bodyContent><div class=parser-output>
        <p>[+12] <a href=/>[+2]</a> [+20] <a href=/>[+1]</a> [+31]</p><div id=toc>{_MENU}</div><h2>[+1]</h2>
        <p><a href=/>[+3]</a> [+66] <a href=/>[+2]</a> [+24]</p><h2>[+2]</h2><p>[+48] <a href=/>[+4]</a></p></div>
        <div id=catlinks><a href=/>[-1]</a> <a href=/>[-3]</a></div></div></div>
        <div id=panel><h3>[-1]</h3>{_MENU}<h3>[-1]</h3>{_MENU}</div><div id=footer><ul><li>[-12]<li>[-30]</ul></div>""",
    "tables": """
        <table><tr><td colspan=2><font size=5>[-3]</font></td></tr><tr><td width=150><a href=/>[-1]</a><br>
        <a href=/>[-2]</a><br><a href=/>[-1]</a></td><td><h2>[+5]</h2>[+85]<br><br>[+62]<p>[+47]</td></tr>
        <tr><td colspan=2><small>[-10]</small></td></tr></table>""",
    "journal": f"""
        <header><h1><a href=/>[-3]</a></h1>{_MENU}</header><main><article id=advertising-and-health><h1>[+14]</h1>
        <section id=abstract><h2>[+1]</h2><p>[+140]</p></section>
        <section id=methods><h2>[+1]</h2><p>[+95]</p><p>[+120]</p>
        </section><section id=discussion><h2>[+1]</h2><p>[+160]</p><p>[+75]</p></section></article>
        <section class=recommended><h2>[-2]</h2><article><h3><a href=/>[-12]</a></h3><p>[-30]</p></article>
        </section></main><footer><p>[-18]</p></footer>""",
    "utility classes": f"""
        <div id=app><div class="flex h-16">{_MENU}</div><div class="mx-auto max-w-3xl"><div class=mb-8>
        <h1 class=text-4xl>[+8]</h1></div><div class=prose><p>[+45]</p><p>[+3]</p><p>[+71]</p><h3>[+5]</h3>
        <p>[+39]</p></div></div><div class="mt-12 rounded"><h3>[-5]</h3><p>[-16]</p>
        <form><button>[-1]</button></form></div><div class=text-sm>[-6]</div></div>""",
    "server forms": f"""
        <form id=aspnetForm><div id=ctl00_header>[-4]{_MENU}</div><div id=ctl00_leftRail>{_MENU}</div>
        <div id=ctl00_mainContent><h1>[+4]</h1><div>[+52]</div><div>[+37]</div><div>[+64]</div></div>
        <div id=ctl00_footer>[-14]</div></form>""",
    "short news": f"""
        <nav>{_MENU}</nav><div class="page left-sidebar"><div class=sidebar>{_MENU}<p>[-12]</p></div>
        <article><h1>[+6]</h1><p>[+29]</p><p>[+14]</p></article></div>
        <section class=more><article><h2><a href=/>[-7]</a></h2><p>[-15]</p></article>
        <article><h2><a href=/>[-6]</a></h2><p>[-18]</p></article></section><footer>[-8]</footer>""",
    "no containers": """
        <p><a href=/>[-1]</a> <a href=/>[-2]</a> <a href=/>[-1]</a><p>[-5]<p><a href=/>[-3]</a><p>[+5]<p>[+64]<p>[+5]
        <p>[+38] <a href=/>[+4]</a><p>[+51]<p>[-2]<p><a href=/>[-8]</a><p><a href=/>[-6]</a><p>[-5]""",
    "recipe": f"""
        <div class=topbar>[-9]</div>{_MENU}<div class=wrapper><div class=post><h1>[+4]</h1><p>[+61]</p><h2>[+1]</h2>
        <ul><li>[+3]<li>[+4]<li>[+2]<li>[+5]</ul><h2>[+1]</h2><ol><li>[+24]<li>[+31]<li>[+12]</ol>
        <div class=newsletter><h3>[-4]</h3><p>[-19]</p></div><p>[+22]</p></div>
        <div id=disqus_thread><div><b>[-1]</b><p>[-52]</p></div><div><b>[-2]</b><p>[-27]</p></div></div></div>""",
}

# Neither the features nor the labeled training pages were tuned on these layouts.
HELD_OUT_LAYOUTS = {
    "magazine": f"""
        <div class=skip-link><a href=#m>[-3]</a></div><header class=global>{_LINKS}</header><main id=m><article>
        <header><p class=kicker>[+2]</p><h1>[+9]</h1>
        <p class=dek>[+22]</p></header><figure><figcaption>[+14]</figcaption></figure><section class=body><p>[+88]
        <p>[+61]<aside class=pullquote>[-19]</aside><p>[+97]<h2>[+3]</h2><p>[+55]</section></article>
        <section class=most-read><h2>[-2]</h2>{_LINKS}</section></main><footer>{_LINKS}<small>[-12]</small></footer>""",
    "government": f"""
        <div id=global-cookie-message><p>[-21]</div><div class=phase-banner><p>[-14]</div>
        <div class=crumbs>{_LINKS}</div><main><div class=grid-row><div class=two-thirds><h1>[+6]</h1><p>[+27]
        <h2>[+3]</h2><p>[+15]<ul><li>[+7]<li>[+5]<li>[+11]</ul><p>[+32]</div><div class=one-third>
        <h2>[-2]</h2>{_LINKS}</div></div></main><div class=feedback><h2>[-4]</h2><button>[-1]</button></div>
        <footer>[-20]</footer>""",
    "forum-like cms": f"""
        <div id=page-wrapper><div id=branding><h1>[-2]</h1></div><div id=main-menu>{_LINKS}</div>
        <div class='region region-content'><h1 class=page-title>[+5]</h1><div class='node node-story'>
        <div class=field-item><p>[+64]<p>[+48]<p>[+9]</div></div><div id=comment-wrapper><h2>[-1]</h2>
        <div class=comment-body><p>[-77]</div><div class=comment-body><p>[-130]</div></div></div>
        <div class='region region-sidebar-first'><h2>[-2]</h2><p>[-44]</div></div>""",
    "static blog": f"""
        <header><a href=/>[-2]</a>{_LINKS}</header><div class=wrapper><h1>[+7]</h1><p>[+71]<pre>[+24]</pre>
        <p>[+12]<pre>[+40]</pre><p>[+58]</div><div class=pagination><a href=/>[-5]</a></div><footer>
        <p>[-16]</footer>""",
    "newsletter site": f"""
        <div class=main-menu>{_LINKS}</div><div class=single-post><div class=post-header>
        <h1 class=post-title>[+8]</h1><h3 class=subtitle>[+15]</h3></div><div class=available-content>
        <div class='body markup'><p>[+90]<p>[+45]<div class=subscription-widget-wrap><p>[-22]</p>
        <form><button>[-1]</button></form></div><p>[+120]</div></div>
        <div class=post-footer><a href=/>[-1]</a></div></div><div class=comments-section><p>[-35]<p>[-60]</div>""",
    "press release": f"""
        <table width=100%><tr><td>{_LINKS}<td><b>[+8]</b><p>[+75]<p>[+66]
        <p>[+31]</td><td>[-6]</table><hr><center>[-11]</center>""",
    "api docs": f"""
        <nav class=navbar>{_LINKS}</nav><div class=docs-wrapper><aside>{_LINKS}{_LINKS}</aside><main>
        <div class=container><article><nav>{_LINKS}</nav><div class=markdown><h1>[+2]</h1><p>[+19]<h2>[+1]</h2>
        <table><tr><th>[+1]<th>[+1]<tr><td>[+1]<td>[+13]<tr><td>[+1]<td>[+8]</table><div class=admonition>
        <p>[+24]</div></div></article><div class=toc>{_LINKS}</div></div></main></div><footer>[-9]</footer>""",
    "tabloid": f"""
        <div class=leaderboard-ad>[-1]</div><div id=hdr>{_LINKS}</div><div id=js-article-text><h2>[+24]</h2><ul>
        <li>[+12]<li>[+14]</ul><div itemprop=articleBody><p>[+28]<p>[+24]<p>[+31]
        <div class=related-carousel>{_LINKS}</div><p>[+26]<p>[+22]</div></div><div id=reader-comments><p>[-18]
        <p>[-9]<p>[-41]</div><div class=puff>{_LINKS}{_LINKS}</div>""",
    "faq": f"""
        <header>{_LINKS}</header><main><h1>[+3]</h1><details><summary>[+8]</summary><p>[+42]</p></details>
        <details><summary>[+8]</summary><p>[+42]</p></details><details><summary>[+8]</summary>
        <p>[+42]</p></details><details><summary>[+8]</summary><p>[+42]</p></details></main><div class=cta>
        <h2>[-4]</h2><p>[-15]</div><footer>{_LINKS}</footer>""",
    "interview": f"""
        <div class=top>{_LINKS}</div><div class=c1><h1>[+10]</h1><p><b>[+9]</b></p><p>[+70]</p><p><b>[+9]</b></p>
        <p>[+70]</p><p><b>[+9]</b></p><p>[+70]</p><p><b>[+9]</b></p><p>[+70]</p></div><div class=c2><h4>[-2]</h4>
        <p>[-35]</p>{_LINKS}</div><div class=btm>[-10]</div>""",
    "shop story": f"""
        <div class=announcement-bar><p>[-7]</div><header>{_LINKS}</header><div id=cart-drawer><h2>[-2]</h2>
        <p>[-5]</div><main><article class=article-template><h1>[+6]</h1><div class=rte><p>[+52]<h3>[+4]</h3>
        <p>[+38]</div></article><div class=product-grid><div><a href=/>[-4]</a><span>[-1]</span></div>
        <div><a href=/>[-3]</a><span>[-1]</span></div></div></main><footer><h2>[-2]</h2><p>[-48]</footer>""",
    "author box": f"""
        <nav>{_LINKS}</nav><div id=primary><article><h1>[+5]</h1><div class=entry-content><p>[+66]<p>[+80]</div>
        <div class=author-bio><h4>[-3]</h4><p>[-39]</div></article><div class=comment-respond><h3>[-3]</h3><form>
        <p>[-12]</form></div></div><div id=secondary class=widget-area><p>[-50]</div>""",
}


def filled(layout: str) -> str:
    """Expand the placeholders, using ``keep`` for each article word and ``drop`` for each boilerplate word."""
    words = {"+": "keep", "-": "drop"}
    return re.sub(
        r"\[([+-])(\d+)]",
        lambda match: " ".join([words[match[1]]] * int(match[2])),
        layout,
    )


def without_names(page: str) -> str:
    return re.sub(r""" (class|id|role)=("[^"]*"|[^\s>]*)""", "", page)


def without_names_or_telling_tags(page: str) -> str:
    return re.sub(
        r"(?<=[</])(article|aside|footer|header|main|nav|section)\b",
        "div",
        without_names(page),
    )
