"""Operators on single texts, against plain versions of what they compute."""

import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeload.llm import bpe, host_rules, html_text, packing, syncmers, warc
from lakeload.llm.words import hash_tokens, word_hashes

# Made-up texts, some of them odd on purpose.
TEXTS = ["", None, " \t\n", "one", "a b c d e f g h a b c d e f g h i", "x\x0by\x1cz\x85w", "Élan vital — ÇA VA?\n\nélan\nélan", "word " * 5000]


def test_words_are_split_at_ascii_white_space_only():
    hashes, begin = word_hashes(TEXTS)
    seen = {}
    for k, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        assert begin[k + 1] - begin[k] == len(words)
        assert all(seen.setdefault(w, h) == h for w, h in zip(words, hashes[begin[k] : begin[k + 1]].tolist()))
    assert len(set(seen.values())) == len(seen)
    assert len(hash_tokens([])) == 0


def repeated(words, window=8):
    runs = [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]
    counts = Counter(runs)
    return len({k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(window)})


def test_measures_match_plain_counts():
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)]
    for text, found in zip(texts, host_rules.measure_texts(texts)):
        text = text or ""
        words = text.encode().split()
        assert found[:2] == (len(words), sum(len(w.decode()) for w in words))
        assert found[4] == repeated(words)


def test_encoding_equals_the_tokenizers_library():
    path = bpe.vocabulary_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
    ours, theirs = bpe.Vocabulary.read(path), Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = [t or "" for t in TEXTS] + ["It's 2024 <|endoftext|>x<|startoftext|", "ΟΔΟΣ İ ﬁ", "aaaaaaaaaaaaaaaaaaaaaaaa", "😀👍🏽 你好"]
    texts += ["".join(rng.choices("abcdeghinorst e'.sé", k=rng.randrange(60))) for _ in range(500)]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids
        assert ours.decode(np.array(ids, np.int64)) == theirs.decode(ids, skip_special_tokens=False)
    assert len(ours.encode(None)) == 0


@pytest.mark.parametrize("seed", range(4))
def test_packed_sequences_hold_everything_once(seed):
    rng = random.Random(seed)
    pieces = [min(int(rng.lognormvariate(5, 1.2)) + 1, 8192) for _ in range(3000)]
    sequence, offset, sizes = packing.pack(pieces)
    for number, size in enumerate(sizes):
        own = sorted((offset[k], pieces[k]) for k in np.flatnonzero(sequence == number))
        end = 0
        for start, length in own:
            assert start == end
            end += length
        assert end <= size and size == min(x for x in packing.LENGTHS if x >= end)
    assert sum(pieces) / sum(sizes) > 0.95


def test_fingerprints_of_edited_and_other_texts():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(3)]
    edited = texts[0][:1000] + texts[1][:1000]
    prints = [syncmers.sketch(*found) for found in syncmers.anchors([*texts, edited, texts[0], "", None, "short"])]
    assert prints[0] == prints[4] and syncmers.likeness_of(prints[0], prints[4]) == 1
    assert 0.3 < syncmers.likeness_of(prints[0], prints[3]) < 0.7
    assert syncmers.likeness_of(prints[0], prints[2]) < 0.05
    assert prints[5] == prints[6] == "" and prints[7]


def test_fingerprints_of_long_texts_know_every_passage():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 10))) for _ in range(3000)]
    text, other = rng.choices(words, k=20_000), rng.choices(words, k=20_000)
    ((hashes, positions),) = syncmers.anchors([" ".join(text)])
    whole = syncmers.sketch(hashes, positions)
    for start in range(0, 20_000, 997):
        passage = text[start : start + 50]
        changed = text[:start] + rng.sample(passage, len(passage)) + text[start + 50 :]
        placed = other[:start] + passage + other[start + 50 :]
        prints = [syncmers.sketch(*found) for found in syncmers.anchors([" ".join(changed), " ".join(placed), " ".join(other)])]
        near = [syncmers.likeness_of(whole, x) for x in prints]
        assert 0.98 < near[0] < 1 and near[1] > near[2]


def test_main_text_leaves_out_what_surrounds_it():
    # A made-up page with an unclosed paragraph and markup inside a script.
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies on this site.</div><article><h1>Title &amp; more</h1><p>First <b>paragraph</b>,
      with a line<br>break.<p>Short.<div class="share">Share this</div></article><section id="comments"><p>A long comment by a reader
      who has a lot to say about it all, and says it.</p></section><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "Title & more\nFirst paragraph , with a line break.\nShort.".replace(" ,", ",")
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


@pytest.mark.parametrize("name", ["page has-sidebar", "no-comments", "with-nav", "sidebar", "share-price"])
def test_names_of_elements_do_not_hide_the_main_text(name):
    # Made-up pages.
    text = "A sentence that is long enough to count as the text of a page."
    advert = '<div class="ad-box">Buy this</div>'
    assert html_text.main_text(f'<div class="{name}"><article><p>{text}</p>{advert}</article></div>') == text
    assert html_text.main_text(f'<form><div class="{name}"><p>{text}</p>{advert}</div></form>') == text
    price = html_text.main_text(f'<article><p>{text}</p><div class="share-price">It costs 5</div><div class="share-buttons">Send</div></article>')
    assert price == f"{text}\nIt costs 5"


def test_main_text_in_several_articles():
    # A made-up page; the last article only points to another page.
    parts = ["A first part with a good deal of text. " * 9, "The second part, which is somewhat shorter. " * 5, "The third part is about as long. " * 7]
    articles = "".join(f"<article><h2>Part</h2><p>{part}</p><p>{part}</p></article>" for part in parts)
    page = f"<body><main>{articles}<article><a href=/x>More</a></article></main><div><p>Top</p><p>Up</p></div></body>"
    assert html_text.main_text(page) == "\n".join(f"Part\n{part.strip()}\n{part.strip()}" for part in parts)


def test_archive_records_refer_to_their_response():
    body = b"<title>A title</title><p>Some&nbsp;text</p><script>no()</script>"
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n%x\r\n%s\r\n0\r\n\r\n" % (len(body), body)
    found = list(warc.derive("<urn:uuid:1>", "http://a/", "2026-01-01T00:00:00Z", {"WARC-Payload-Digest": "sha1:X"}, message))
    assert [r[1] for r in found] == ["metadata", "conversion"]
    assert all(r[4]["WARC-Refers-To"] == "<urn:uuid:1>" and r[4]["WARC-Block-Digest"] == warc.digest(r[5]) for r in found)
    assert b"payload-digest: sha1:X" in found[0][5] and found[1][5].decode() == "A title\nSome text"
    assert [r[1] for r in warc.derive(None, None, None, {}, b"")] == ["metadata"]


@pytest.mark.parametrize("piece", ["<a", "<p", "<a ", "<a '", '<a "x', "<!", "<title>", "</title", "<div>", "<td><p><div>", "<li><span>", "<script ", "<!--", "&"])
def test_malformed_pages_take_no_longer_than_others(piece):
    # A made-up megabyte of markup that never closes.
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    html_text.main_text(page)
    warc.page_text(page)
    warc.page_title(page)
    assert time.process_time() - start < 30


LONG = "A sentence that is long enough to count as the text of a page, with a second half. " * 6


def test_comments_and_other_stories_are_no_main_text():
    # Made-up pages; each comment and related story is an article of its own.
    story = f"<article><h1>Title</h1><p>{LONG}</p></article>"
    comment = f"<article><p>{LONG}{LONG}</p></article>"
    for name in ("comments", "user-comments", "related", "related-stories", "comment-thread"):
        page = f'<body>{story}<div class="{name}">{comment}{comment}</div></body>'
        assert html_text.main_text(page) == f"Title\n{LONG.strip()}"
    plain = f'<body><div id="content"><p>{LONG}</p></div><div class="comments"><p>{LONG}{LONG}</p></div></body>'
    assert html_text.main_text(plain) == LONG.strip()


def test_headings_and_short_paragraphs_stay_without_an_article():
    # A made-up page.
    page = f"<body><div><a href=/>Home</a> <a href=/b>News</a></div><div><h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p></div><p>The end.</p></div></body>"
    assert html_text.main_text(page) == f"Title\n{LONG.strip()}\n{LONG.strip()}\nThe end."


def test_archive_records_keep_repeated_headers_and_many_chunks():
    body = b"1\r\nx\r\n" * 100_000 + b"0\r\n\r\n"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nTransfer-Encoding: chunked\r\n\r\n"
    metadata, conversion = warc.derive("<urn:uuid:1>", None, None, {}, head + body)
    assert b"http-header-set-cookie: a=1\r\nhttp-header-set-cookie: b=2\r\n" in metadata[5]
    assert conversion[5] == b"x" * 100_000


def test_counted_tokens_equal_encoded_ones():
    vocabulary = bpe.Vocabulary.read(bpe.vocabulary_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"]))
    texts = [*TEXTS, "It's 2024 <|endoftext|>x Hello hello HELLO", "ΟΔΟΣ İ ﬁ 😀👍🏽 你好", "x" * 3000]
    for _ in range(2):
        assert vocabulary.count(texts).tolist() == [len(vocabulary.encode(text)) for text in texts]
