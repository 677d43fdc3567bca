"""Secret spans against plain patterns and plainly computed entropy. All secrets here are made up for the tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

from nodal.llm import secret_scan
from tests.llm.samples import documents, odd_rows, texts

PATTERNS = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def plain_spans(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, good)) in enumerate(PATTERNS.items()) for m in re.finditer(pattern, text or "") if good(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def made_up(seed, n):
    rng = random.Random(seed)
    pieces = ["password", "Token", "api_key", "APIKEY", "ſecret", "secret", "AKIA", "AKIAAKIA", "=", ": ", " = \"", "'", "é", " ", ".", "abc", "hunter2x", "0123456789abcdef", "deadbeefdeadbeefdeadbeef"]
    chunk = lambda: "".join(rng.choice("ABCDEF0123456789XYZ") for _ in range(rng.randint(3, 24)))
    return ["".join(rng.choice([rng.choice(pieces), rng.choice(pieces), chunk()]) for _ in range(rng.randint(1, 14))) for _ in range(n)]


def test_well_formed_spans_equal_plain_patterns(spark):
    rows = made_up(1, 800) + texts()
    docs = documents(spark, rows)
    found = {r["doc_id"]: r for r in secret_scan.secret_report(docs).collect()}
    for row in docs.collect():
        spans = plain_spans(row["text"])
        r = found[row["doc_id"]]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[0] == kind for s in spans) for kind in PATTERNS]
        written = ["%s:%d:%d" % s for s in spans]
        assert r["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [s for s in r["spans"].split(",") if s and not s.startswith("random")] == written
        starts = [int(s.split(":")[1]) for s in r["spans"].split(",") if s]
        assert starts == sorted(starts)


def test_entropy_of_windows_equals_plain_counts():
    rng, w = random.Random(2), secret_scan.WINDOW
    for _ in range(200):
        text = "".join(rng.choice(rng.choice(["ab", "abcdef", string.ascii_letters])) for _ in range(rng.randint(1, 90)))
        covered = set()
        for at in range(len(text) - w + 1):
            counts = Counter(text[at : at + w]).values()
            if -sum(n / w * math.log2(n / w) for n in counts) >= 3.3:
                covered |= set(range(at, at + w))
        places = secret_scan.random_places(text, 3.3)
        assert {i for first, last in places for i in range(first, last)} == covered


def test_random_strings_are_added_and_harmless_ones_are_not():
    kinds = lambda text: [text[s[1] : s[2]] for s in secret_scan.find_spans(text) if s[0] == "random"]
    secret = "x9Kq2ZtR7bLw4VnP8sYd3HfM"
    assert kinds(f"deploy with {secret} today") == [secret]
    assert kinds(f"https://example.com/hook/{secret}?x=1") == [secret]
    assert kinds("9F86D081884C7D659A2FEAA0C55AD015") == ["9F86D081884C7D659A2FEAA0C55AD015"]
    for harmless in (
        "id 123E4567-E89B-12D3-A456-426614174000",
        "sha256: 9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B2B0B822C",
        "files/user_profile_image_2024_large_version2",
        "getElementByIdAndRemoveAllChildren2",
        "4929 1234567890123456789012345678",
        "antidisestablishmentarianismus",
    ):
        assert kinds(harmless) == []
    hidden = f'token = "{secret}"'
    assert [s[0] for s in secret_scan.find_spans(hidden)] == ["assign"]


def test_odd_rows_and_long_texts(spark):
    assert secret_scan.secret_report(odd_rows(spark)).count() == odd_rows(spark).count()
    assert secret_scan.secret_report(documents(spark, [])).count() == 0
    long = "x9Kq2ZtR7bLw4VnP8sYd3HfM " * 20_000
    assert len(secret_scan.find_spans(long)) == 20_000
