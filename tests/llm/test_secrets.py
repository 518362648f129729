"""Pattern findings against a plain search, and the network on made-up labelled findings."""

import random
import re

import numpy as np
import pytest

from gradewise.llm.secrets import (
    candidates_of,
    character_codes,
    digest_findings,
    fit_secret_network,
    list_candidates,
    margins,
    scan_secrets,
)

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def made_up_findings(n, seed):
    """Random strings as secrets; file names, hosts and dates as harmless ones. All are made up."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        before = rnd.choice(["the key ", "see ", "at ", "and then "])
        harmless = rnd.choice([f"chapter_{i}_of_the_book.txt", f"www.site{i % 90}.example.org", f"2021-03-{i % 30:02d}T00:00:00"])
        rows.append((before, harmless, " and", False))
        rows.append((before, "".join(rnd.choices(ALPHABET, k=rnd.randint(16, 40))), " and", True))
    return rows


@pytest.fixture(scope="module")
def network(spark):
    return fit_secret_network(spark.createDataFrame(made_up_findings(700, 1), "before string, value string, after string, secret boolean"))


def test_network_on_findings_it_has_not_seen(network):
    rows = made_up_findings(300, 2)
    windows = [character_codes(*r[:3]) for r in rows]
    together = margins(network, windows)
    assert np.allclose(together, [margins(network, [w])[0] for w in windows], atol=1e-4)
    secret = np.array([r[3] for r in rows])
    cut = np.quantile(together[secret], 0.05)
    assert (together[~secret] < cut).mean() > 0.98
    # A candidate longer than one block of characters.
    assert margins(network, [character_codes("", "a1" * 100_000, "")]).shape == (1,)


def test_patterns():
    # Made-up values, none of them a real secret.
    text = "Token: 'abcdefghijkl' api-key=short apiKey=\"0123456789abcdef\" AKIA1234567890ABCD AKIA123 ſecret=abcdefghijklmnop deadbeefdeadbeef0"
    got = [(c.kind, text[c.start : c.end], text[c.value_start : c.end]) for c in candidates_of(text)]
    assert got == [
        ("assign", "Token: 'abcdefghijkl", "abcdefghijkl"),
        ("assign", 'apiKey="0123456789abcdef', "0123456789abcdef"),
        ("hex", "0123456789abcdef", "0123456789abcdef"),
        ("access", "AKIA1234567890ABCD", "AKIA1234567890ABCD"),
        ("hex", "deadbeefdeadbeef0", "deadbeefdeadbeef0"),
    ]
    rnd = random.Random(4)
    for _ in range(2000):
        text = "".join(rnd.choices(["token=", "AKIA", "abc123", "f00d", "X", " ", "-", "=", "é"], k=12))
        want = {m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16}
        assert {(c.start, c.end) for c in candidates_of(text) if c.kind == "hex"} == want
        fixed = [range(c.start, c.end) for c in candidates_of(text) if c.kind]
        assert not any(set(r) & set(range(c.start, c.end)) for c in candidates_of(text) if not c.kind for r in fixed)


def test_odd_documents(spark, network):
    # The key below is made up.
    texts = [None, "", "no secrets here", "é use Zq8Lw2Xc9Vb4Nm7Kj5Hg3Fd1Sa6 now", "é use Zq8Lw2Xc9Vb4Nm7Kj5Hg3Fd1Sa6 now", "word " * 400_000 + "AKIA1234567890ABCD"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, findings string, n_hex int")
    got = {r.doc_id: r for r in digest_findings(scan_secrets(docs, network)).collect()}
    assert [got[i].spans for i in range(6)] == ["", "", "", "learned:6:33", "learned:6:33", "access:2000000:2000018"]
    assert [(r.n_assign, r.n_access, r.n_hex) for r in got.values() if r.doc_id in (3, 5)] == [(0, 0, 0), (0, 1, 0)]
    assert scan_secrets(docs.limit(0), network).collect() == []
    assert list_candidates(docs).count() == 3


def test_without_labelled_findings_the_patterns_remain(spark):
    nothing = fit_secret_network(spark.createDataFrame([], "before string, value string, after string, secret boolean"))
    docs = spark.createDataFrame([(1, "AKIA1234567890ABCD Zq8Lw2Xc9Vb4Nm7Kj5Hg3Fd1Sa6")], "doc_id long, text string")
    assert digest_findings(scan_secrets(docs, nothing)).first().spans == "access:0:18"
