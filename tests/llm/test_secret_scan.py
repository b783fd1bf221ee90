import time
"""All credentials here are made up for the tests."""

import base64
import json

from shelfwise.llm.secret_scan import find_secrets, is_private_key, scan_secrets


def _der(tag, content):
    size = len(content)
    length = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + length + content


RSA_LIKE = _der(0x30, b"".join(_der(2, bytes([7]) * n) for n in (1, 60, 3, 60, 30, 30, 30, 30, 30)))


def _url(data):
    return base64.urlsafe_b64encode(json.dumps(data).encode()).decode().rstrip("=")


def test_plain_findings():
    text = "é Password = 'hunter22' token: short secret=abc=defgh AKIA1234567890ABCD AKIA12 " + "0f" * 16 + " " + "0f" * 15
    assert find_secrets(text) == [
        ("assign", 2, 22),
        ("assign", text.index("secret="), text.index("secret=") + 16),
        ("access", text.index("AKIA"), text.index("AKIA") + 18),
        ("hex", text.index("0f"), text.index("0f") + 32),
    ]
    assert find_secrets("paſſword=longenough") == []
    assert find_secrets(None) == find_secrets("") == find_secrets("plain text " * 50_000) == []


def test_encoded_keys_are_parsed():
    assert is_private_key(RSA_LIKE)
    assert not is_private_key(RSA_LIKE[:-1]) and not is_private_key(RSA_LIKE + b"x") and not is_private_key(b"")
    body = base64.b64encode(RSA_LIKE).decode()
    block = f"-----BEGIN RSA PRIVATE KEY-----\n{body[:64]}\n{body[64:]}\n-----END RSA PRIVATE KEY-----"
    assert find_secrets(f"x {block} y") == [("key", 2, 2 + len(block))]
    assert ("key", 0, len(body)) in find_secrets(body)
    assert find_secrets(base64.b64encode(b"just some words, long enough to look like a key").decode()) == []
    assert [kind for kind, _, _ in find_secrets(RSA_LIKE.hex())] == ["hex", "key"]
    assert ("key", 0, 2 * len(RSA_LIKE)) in find_secrets(RSA_LIKE.hex().upper())
    for text in (json.dumps({"private_key": block}), json.dumps(json.dumps({"private_key": block.replace("\n", "\r\n")}))):
        assert ("key", text.index("-----BEGIN"), text.rindex("-----") + 5) in find_secrets(text)


def test_signed_tokens_need_a_header():
    token = f"{_url({'alg': 'HS256'})}.{_url({'sub': 'x'})}.c2lnbmF0dXJl"
    assert find_secrets(f"see {token}.") == [("token", 4, 4 + len(token))]
    assert find_secrets(f"{_url({'no': 'algorithm'})}.{_url({'sub': 'x'})}.c2lnbmF0dXJl") == []


def test_rows(docs):
    rows = [(1, "secret: abcdefgh"), (1, "secret: abcdefgh"), (2, None), (None, "")]
    got = scan_secrets(docs(rows)).collect()
    assert sorted((r["doc_id"] or 0, [tuple(s) for s in r["spans"]]) for r in got) == [
        (0, []), (1, [("assign", 0, 16)]), (1, [("assign", 0, 16)]), (2, []),
    ]
    assert scan_secrets(docs(rows).limit(0)).count() == 0


def test_time_grows_with_the_text():
    """A made-up megabyte of token beginnings, and of other runs that might be secrets."""
    start = time.perf_counter()
    assert find_secrets("eyJ" * 350_000) == []
    for text in ("-----BEGIN PRIVATE KEY-----" * 40_000, "token = " * 120_000, "AKIA" * 3 + "a" * 1_000_000):
        find_secrets(text)
    assert time.perf_counter() - start < 10
