"""Main text of pages whose blocks are known, against counting the blocks by hand."""

from collections import Counter, defaultdict

import numpy as np

from meterflow.llm.page_text import extract_text

# All pages in this module are made up for the tests.


def test_blocks_that_recur_on_a_site_go_and_all_others_stay(spark):
    rng, pages, shown = np.random.default_rng(6), [], []
    shares = {f"Block {b}": share for b, share in enumerate([1.0, 0.9, 0.75, 0.3, 0.2, 0.05])}
    for i in range(400):
        host = "hot.example" if i % 3 == 0 else f"site{i % 40}.example"
        # What a site shows on most pages differs from site to site.
        blocks = [f"{host if 'site' in host else 'Hot'} {b}" for b, share in shares.items() if rng.random() < share] + [f"Own text {i}"]
        rng.shuffle(blocks)
        shown.append((host, blocks))
        body = "".join(f"<div><p>{b}</p></div>" for b in blocks)
        pages.append((i, f"https://{host}/{i}", f"<header>Site</header><article><h1>Title {i}</h1>{body}</article>" if i % 2 else f"<h1>Title {i}</h1>{body}"))
    on, total = defaultdict(Counter), Counter()
    for host, blocks in shown:
        on[host].update(blocks)
        total[host] += 1
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    removed = 0
    for i, (host, blocks) in enumerate(shown):
        kept = [b for b in blocks if on[host][b] < 5 or on[host][b] < 0.5 * total[host]]
        assert found[i].split("\n") == [f"Title {i}", *kept]
        removed += len(blocks) - len(kept)
    assert removed > 400


def test_classes_that_name_something_else_are_kept(spark):
    article = (
        '<article><div class="share-price">Price 5</div><ul class="related-work"><li>Work</li></ul><p class="notice-period">Period</p>'
        '<div class="ad-box">Buy</div><div class="comments">Nice!</div><div class="share-buttons">Share</div></article>'
    )
    pages = [(1, None, article), (2, None, "<header>Site name</header><div class='site-header'>Top</div><p>Text</p>"), (3, None, "<article><header><h1>Title</h1></header>Text</article>")]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "Price 5\nWork\nPeriod", 2: "Text", 3: "Title\nText"}
