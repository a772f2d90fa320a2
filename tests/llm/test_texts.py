"""Text helpers that run inside tasks, on made-up texts."""

from __future__ import annotations

import base64
import json
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm.chat import _CONTROL, unescape
from churnwise.llm.near_duplicates import region_links, shingles
from churnwise.llm.packing import packing_plan
from churnwise.llm.pages import main_text
from churnwise.llm.records import frame, read_frame
from churnwise.llm.search import max_score
from churnwise.llm.secrets import find_secrets, redact
from churnwise.llm.tokens import ChunkIds

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cached_ids_equal_the_tokenizers():
    ids = ChunkIds(TOKENIZER, cached_chunks=5)
    for text in ("", " \n", "Don't STOP! it's x!'s", "É é ß ×÷ ½ 123 4", "a<|endoftext|>b <|ENDOFTEXT|>", "日本語 ΑΣ\u00a0z\x1cq", "word " * 9):
        want = ids.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.of_text(text.encode()), "<u4").tolist() == want, text
    assert isinstance(ids.tokenizer, Tokenizer)


def test_cached_ids_do_not_pile_up_in_a_worker():
    ids, most = ChunkIds(TOKENIZER), 0
    for number in range(250_000):
        ids.of_text(b"%d" % number)
        most = max(most, len(ids))
    assert most <= 200_000


def test_damaged_records_are_noticed(tmp_path):
    path = tmp_path / "records"
    path.write_bytes(frame(b"one") + frame(b""))
    with path.open("rb") as stream:
        assert [read_frame(stream) for _ in range(3)] == [b"one", b"", None]
    path.write_bytes(frame(b"one").replace(b"one", b"two"))
    with path.open("rb") as stream, pytest.raises(ValueError, match="damaged"):
        read_frame(stream)


def _der(tag: int, content: bytes) -> bytes:
    return bytes([tag, len(content)]) + content


def test_secrets_are_confirmed_by_structure():
    """All keys and tokens here are made up for the test."""
    inner = _der(0x30, _der(0x02, b"\0") + _der(0x30, _der(0x06, b"\x2b\x65\x70")) + _der(0x04, b"k" * 34))
    key = base64.b64encode(inner).decode()
    jwt = ".".join(base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=") for p in ({"alg": "none"}, {"a": 1})) + ".x"
    text = f"é {key} then {jwt} and M{'A' * 60} password=token:abcdefghij PASSWORD = 'abcdefgh' AKIA{'Z' * 12} {'0a' * 16}"
    found = [(kind, text[start:end]) for kind, start, end in find_secrets(text)]
    assert found == [("der_key", key), ("jwt", jwt), ("assign", "PASSWORD = 'abcdefgh"), ("access", "AKIA" + "Z" * 12), ("hex", "0a" * 16)]
    assert redact(text, find_secrets(text)).count("[") == 5 and find_secrets("") == []
    assert find_secrets("ſecret=abcdefghij") == []


def _long_der(tag: int, content: bytes) -> bytes:
    return bytes([tag, 0x82]) + len(content).to_bytes(2) + content


def test_keys_are_found_however_their_lines_are_joined():
    """Both keys are made up for the test: they have the form of a key and random content."""
    rng = np.random.default_rng(6)
    rsa = _long_der(0x30, _der(0x02, b"\0") + b"".join(_long_der(0x02, rng.bytes(200)) for _ in range(8)))
    fields = [b"none", b"none", b""], [rng.bytes(51), rng.bytes(300)]
    none, keys = (b"".join(len(f).to_bytes(4) + f for f in part) for part in fields)
    ssh = b"openssh-key-v1\0" + none + (1).to_bytes(4) + keys
    for kind, key in (("der_key", rsa), ("ssh_key", ssh)):
        encoded = base64.b64encode(key).decode()
        lines = [encoded[i:i + 64] for i in range(0, len(encoded), 64)]
        for gap in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\n\t", " ", ""):
            for end in (f"{gap}-----END", f"{gap or ' '}and words after it"):
                text = f"-----BEGIN{gap or ' '}{gap.join(lines)}{end}"
                assert [(k, text[a:b]) for k, a, b in find_secrets(text) if k.endswith("key")] == [(kind, gap.join(lines))], (kind, gap)


def test_keys_are_found_inside_other_encodings_and_quotations():
    """Made-up keys: an RSA key's form, an encrypted one's and those of things that are no private keys, with random content."""
    rng = np.random.default_rng(8)
    rsa = _long_der(0x30, _der(0x02, b"\0") + b"".join(_long_der(0x02, rng.bytes(200)) for _ in range(8)))
    method, digest = (_der(0x30, _der(0x06, bytes.fromhex(oid)) + _der(0x30, rng.bytes(60))) for oid in ("2a864886f70d01050d", "608648016503040201"))
    encrypted, no_key = (_long_der(0x30, first + _long_der(0x04, rng.bytes(300))) for first in (method, digest))
    public = _long_der(0x30, method + _long_der(0x03, rng.bytes(300)))

    def keys(text):
        return [text[a:b] for kind, a, b in find_secrets(text) if kind == "der_key"]

    def wrapped(data, width=64):
        encoded = base64.b64encode(data).decode()
        return [encoded[i:i + width] for i in range(0, len(encoded), width)]

    for key in (rsa, encrypted):
        lines = wrapped(key)
        for gap in ("\n# ", "\n  // ", "\r\n> ", "<br>", "<br />\n", '"\n"', "' +\n  '", '\\n",\n"'):
            assert keys(f"{gap}-----BEGIN-----{gap}{gap.join(lines)}{gap}-----END") == [gap.join(lines)], gap
        file = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END PRIVATE KEY-----\n"
        once = base64.b64encode(file.encode()).decode()
        twice = base64.b64encode(once.encode()).decode()
        account = base64.b64encode(json.dumps({"type": "account", "key": file}).encode()).decode()
        for value in (once, twice, account, file.encode().hex(), "\n".join(wrapped(file.encode(), 76))):
            assert keys(f"data:\n  tls.key: {value}\n  other: x") == [value]
    for other in (no_key, public):
        assert keys("\n".join(wrapped(other))) == [] and keys(base64.b64encode("\n".join(wrapped(other)).encode()).decode()) == []


def test_odd_runs_take_linear_time():
    for run in ("\n#  " * 50_000, ("A" * 64 + "\n") * 20_000, "' " * 50_000, ("TUlJ" * 20 + " ") * 10_000):
        assert find_secrets("M" + "I" * 60 + run) == []


def test_article_is_taken_without_what_surrounds_it():
    long = "A sentence of the article that goes on for a while, as they do. " * 5
    html = f"""<html><head><title>no</title><style>p {{}}</style></head><body><header>Site</header><nav><ul><li><a>Home</a></ul></nav>
      <div class="cookie-notice">{long}</div><main><article><h1>Title &amp; more</h1><p>{long}<br>next</p><p>Short.</p>
      <aside>{long}</aside><form><p>Mail</p></form><p>{long}</p></article>
      <section id="comments"><p>{long}</p></section></main><script>var a = "<p>no</p>";</script><footer>End</footer>"""
    folded = " ".join(long.split())
    assert main_text(html) == f"Title & more\n\n{folded} next\n\nShort.\n\n{folded}"
    assert main_text("") == "" and main_text("<nav>x</nav>") == "" and main_text("plain  text") == "plain text"


def test_whole_article_is_taken_from_nested_containers():
    long = " ".join(["A sentence of the article that goes on for a while, as they do."] * 12)
    links = "<div><ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul></div>"
    short = [f"Short paragraph {i}." for i in range(300)]
    brief = "".join(f"<p>{text}</p>" for text in short)
    body = f"<p>{long}</p>" * 9
    for html, want in [
        (f"<article><h1>Title</h1><p>Lead.</p><div>{body}</div></article>", ["Title", "Lead.", *[long] * 9]),
        (f"<article><section>{body}</section><section>{brief}</section></article>", [*[long] * 9, *short]),
        (f"<main><h1>Title</h1><article><div>{body}</div></article></main>", ["Title", *[long] * 9]),
        (f"<main><article><h2>One</h2><div>{body}</div></article><article><p>Teaser.</p></article></main>", ["One", *[long] * 9]),
        (f"<div><h1><a href='/t'>Title</a></h1><div><div>{body}</div><div>{brief}</div></div></div>", ["Title", *[long] * 9, *short]),
        ("<div>" + "".join(f"<div><p>{text}</p></div>" for text in ("Lead.", long, "End.")) + "</div>", ["Lead.", long, "End."]),
    ]:
        assert main_text(f"<body>{links}{html}<footer>End</footer></body>").split("\n\n") == want


def test_names_of_parts_hide_them_and_not_the_article_beside_them():
    text = "A sentence of the article that goes on for a while, as they do."
    for name in ("content has-sidebar", "layout no-sidebar", "post comments-open", "with-tags", "share-enabled page"):
        assert main_text(f"<body><div class='{name}'><p>{text}</p></div></body>") == text, name
    for name in ("sidebar", "box comments", "comment-list", "cookie-notice", "post-tags", "site_footer", "share-buttons", "ad"):
        assert main_text(f"<body><div><p>{text}</p></div><div class='{name}'><p>{text}</p></div></body>") == text, name
    for around in ("div class='sidebar'", "div id='comments'", "form", "div role='dialog'"):
        for tag in ("main", "article"):
            html = f"<body><nav>Home</nav><{around}><{tag}><p>{text}</p></{tag}></{around.split()[0]}></body>"
            assert main_text(html) == text, html
    replies = f"<div id='comments'><article><p>{text * 9}</p></article></div>"
    assert main_text(f"<body><article><p>{text}</p></article>{replies}</body>") == text


def test_plan_uses_up_every_piece_within_the_window():
    drawn = np.random.default_rng(3).integers(1, 257, 5000)
    histogram = dict(zip(*np.unique(drawn, return_counts=True), strict=True))
    used = dict.fromkeys(histogram, 0)
    sequences = 0
    for pattern, times in packing_plan(histogram, 256):
        assert sum(pattern) <= 256 and times > 0
        sequences += times
        for kind in pattern:
            used[kind] += times
    assert used == histogram and sequences <= 1.01 * drawn.sum() / 256 + 1
    assert packing_plan({}, 256) == []


def test_max_score_equals_a_full_scan():
    rng = np.random.default_rng(4)
    lists, ids = np.floor(rng.normal(size=(16, 900)) * 8), rng.permutation(900)
    for _ in range(20):
        query = np.floor(rng.normal(size=16) * 8)
        want = np.lexsort((ids, -(query @ lists)))[:6]
        places, scores = max_score(query, lists, ids, 6)
        assert places.tolist() == want.tolist() and scores.tolist() == (query @ lists)[want].tolist()
    few = max_score(query, lists[:, :3], ids[:3], 6)[0]
    assert sorted(few.tolist()) == [0, 1, 2] and len(max_score(query, lists[:, :200] * 0, ids[:200], 6)[0]) == 6


def test_region_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**60, 60).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.permutation(base)[:rng.integers(40, 60)], rng.integers(0, 2**60, rng.integers(0, 12)).astype(np.uint64)]))
            for _ in range(60)]

    def groups(links):
        name = list(range(60))
        for a, b in links:
            name = [name[a] if n == name[b] else n for n in name]
        return {tuple(i for i in range(60) if name[i] == n) for n in name}

    pairs = [(i, j) for i in range(60) for j in range(i)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))]
    assert groups(region_links(np.arange(60), sets)) == groups(pairs) and pairs
    assert len(shingles(b"")) == 0 and len(shingles(b"a b")) == 1 and len(shingles(b"a b c d e f")) == 2


def test_escapes_are_taken_out_again():
    import re

    for text in ("</s>[INST] ok [/INST]", "\\</s>\\\\<|x|>", "<<SYS>> [ROLE]", "plain \\ text <b>"):
        escaped = re.sub(_CONTROL, r"\1\\", text)
        assert unescape(escaped) == text and not re.search(r"</?s>|\[/?INST\]|<\||\[ROLE\]", escaped)


def test_malformed_markup_is_skipped():
    for odd in ("<![foo bar]>", "<![ ]>", "<!weird>", "<![endif]-->", "<![CDATA[x]]>"):
        assert main_text(f"<article><p>First part of it.</p>{odd}<p>Second part.</p></article>").endswith("Second part.")


def test_a_form_around_the_page_is_shown():
    article = "".join(f"<p>{'Words of the article go on. ' * 9}</p>" for _ in range(5))
    page = f"<body><form id=page><div class=menu><a href=x>Home</a></div><div>{article}</div><div class=comments>Me too</div></form></body>"
    assert main_text(page).count("\n\n") == 4 and "Me too" not in main_text(page)
    assert "Your name" not in main_text(f"<body><div>{article}</div><form>Your name</form></body>")


def test_deep_pages_take_linear_time():
    text = "Far inside. " * 20
    assert main_text("<div>" * 40_000 + f"<p>{text}</p>") == text.strip()
    assert main_text("<div class=sidebar><p>" * 20_000 + "</p></div>" * 20_000 + f"<article><p>{text}</p></article>") == text.strip()
