"""Pages written by hand for this test, each in a layout of its own. All texts are made up."""

import pytest

from tillroll.llm import main_text
from tillroll.llm.tables import read

TITLE = "Harbour wall reopens after winter repairs"
ONE = "The harbour wall was opened again on Monday, four months after a storm had torn away its outer steps."
TWO = "Masons replaced some ninety blocks, most of them cut from the same quarry that supplied the first builders."
THREE = "Anglers may return at once, while the lamp at the far end will stay dark until a new lens arrives in May."
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
STORY = [TITLE, ONE, TWO, THREE]
REPLY = "I walked out there yesterday and the new steps are splendid, well done to everybody who worked on them."
OTHER = "My grandfather helped to mend the same wall in the fifties, and he always said that it would go again."
LINKS = [("/", "Home"), ("/news", "News"), ("/sport", "Sport"), ("/tides", "Tide tables")]
ITEMS = "".join(f'<li><a href="{u}">{t}</a></li>' for u, t in LINKS)
INLINE = " | ".join(f'<a href="{u}">{t}</a>' for u, t in LINKS)
NOTICE = "We use cookies to remember your settings. By reading on you agree to our use of them."

PAGES = {
    "comment list": (f'<div id="header"><h2>The Bay Courier</h2></div><div class="post"><h1>{TITLE}</h1>{BODY}</div>'
                     f'<ol class="commentlist"><li><p>{REPLY}</p></li><li><p>{OTHER}</p></li></ol>', STORY),
    "comments inside the article": (f'<nav><ul>{ITEMS}</ul></nav><article><h1>{TITLE}</h1>{BODY}<section id="comments"><h3>2 comments</h3>'
                                    f"<p>{REPLY}</p><p>{OTHER}</p></section></article>", STORY),
    "comment thread of divs": (f'<main><h1>{TITLE}</h1>{BODY}</main><div class="CommentThread"><div class="comment-body"><p>{REPLY}</p></div>'
                               f'<div class="comment-body"><p>{OTHER}</p></div></div>', STORY),
    "table layout": (f'<table width="100%"><tr><td width="150">{INLINE}</td><td><h1>{TITLE}</h1>{BODY}</td></tr></table>', STORY),
    "table layout with a menu of rows": ("<table><tr><td><table>" + "".join(f'<tr><td><a href="{u}">{t}</a></td></tr>' for u, t in LINKS)
                                         + f"</table></td><td><h1>{TITLE}</h1>{BODY}</td></tr></table>", STORY),
    "notice inside the article": (f'<article><h1>{TITLE}</h1><p>{ONE}</p><div class="cookie-notice"><p>{NOTICE}</p></div><p>{TWO}</p><p>{THREE}</p></article>', STORY),
    "advert inside the article": (f'<article><h1>{TITLE}</h1><p>{ONE}</p><div class="advertisement">Fresh crab, every Friday at the pier.</div>'
                                  f"<p>{TWO}</p><p>{THREE}</p></article>", STORY),
    "no telling names": (f"<div><ul>{ITEMS}</ul></div><div><h1>{TITLE}</h1>{BODY}</div><div><ul>{ITEMS}</ul></div>", STORY),
    "paragraphs in the body": (f"<p>{INLINE}</p><h1>{TITLE}</h1>{BODY}<p>{INLINE}</p>", STORY),
    "joined names": (f'<div class="topnav"><ul>{ITEMS}</ul></div><div class="articlebody"><h1>{TITLE}</h1>{BODY}</div>'
                     f'<div class="sidebarright"><p>Subscribers read the tide tables a week ahead.</p></div><div class="pagefooter"><p>Printed in the old town since 1904.</p></div>', STORY),
    "capital letters": (f'<DIV ID="NavBar"><UL>{ITEMS}</UL></DIV><DIV ID="MainContent"><H1>{TITLE}</H1>{BODY}</DIV><DIV ID="Footer"><P>All rights reserved.</P></DIV>', STORY),
    "list in the article": (f'<header><p>The Bay Courier</p></header><article><h1>{TITLE}</h1><p>{ONE}</p><ul><li>Ninety new blocks of stone</li><li>Two new ladders</li></ul><p>{TWO}</p></article>',
                            [TITLE, ONE, "Ninety new blocks of stone", "Two new ladders", TWO]),
    "links within sentences": (f'<nav>{INLINE}</nav><main><h1>{TITLE}</h1><p>{ONE.replace("storm", "<a href=/storm>storm</a>")}</p><p>{TWO}</p></main>', [TITLE, ONE, TWO]),
    "sign-up form and share bar": (f'<article><h1>{TITLE}</h1><div class="share-buttons"><a href="#">Share</a> <a href="#">Send</a></div>{BODY}'
                                   f'<form class="newsletter"><label>Your address</label><button>Subscribe</button></form></article>', STORY),
    "related stories": (f'<div class="content"><h1>{TITLE}</h1>{BODY}<div class="related-stories"><h3>Read next</h3><ul>{ITEMS}</ul></div></div>', STORY),
    "roles only": (f'<div role="navigation"><ul>{ITEMS}</ul></div><div role="main"><h1>{TITLE}</h1>{BODY}</div><div role="complementary"><ul>{ITEMS}</ul></div>', STORY),
    "quotation": (f'<div class="entry-content"><h1>{TITLE}</h1><p>{ONE}</p><blockquote><p>{TWO}</p></blockquote><p>{THREE}</p></div><div class="site-footer"><p>Contact the editors by post.</p></div>', STORY),
}


@pytest.fixture(scope="module")
def model(spark, data_root):
    return main_text.learn(read(spark, f"{data_root}/sf0.1", "pages"))


@pytest.mark.parametrize("layout", PAGES)
def test_layout(model, layout):
    body, expected = PAGES[layout]
    page = f"<html><head><title>{TITLE} - The Bay Courier</title></head><body>{body}</body></html>"
    assert main_text.main_texts(main_text.PageBlocks(), model, [page])[0].split("\n") == expected
