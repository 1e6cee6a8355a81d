"""The licence scan against plain Python, over wordings made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from dimtrail.llm import licenses


def words(text: str) -> Counter:
    return Counter(w for w in re.split(r"[\W_]+", text.lower()) if w)


def expected(files: dict[str, str]) -> dict[str, tuple]:
    """(license, cosine, license_path) of each path, every text compared with every template."""
    said = {text for text in files.values() if re.search(licenses.HEADER, text)}
    frequency = Counter(w for text in [*said, *{t for _, t in licenses.TEMPLATES}] for w in words(text))
    weigh = lambda text: {w: n * (1 + math.log1p(len(said) / frequency[w])) for w, n in words(text).items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    templates = [(name, weigh(text)) for name, text in licenses.TEMPLATES]
    own = {}
    for path, text in files.items():
        if text in said:
            v = weigh(text)
            cosine, name = max((sum(x * t.get(w, 0) for w, x in v.items()) / norm(v) / norm(t), name) for name, t in templates)
            if cosine >= licenses.LEAST_COSINE:
                own[path] = (cosine, name, path)
    found = {}
    for path in files:
        best, folder = own.get(path), path
        while best is None and folder:
            folder = folder.rpartition("/")[0]
            given = [own[p] for p in own if re.search(licenses.LICENSE_FILE, p) and p.rpartition("/")[0] == folder]
            best = max(given, default=None)
        found[path] = (best[1], best[0], best[2]) if best else (None, None, None)
    return found


def test_scan_equals_plain_python(spark):
    rng = random.Random(5)
    notices = [" ".join(words(text).elements()) for _, text in licenses.TEMPLATES if len(text) < 600]
    folders = ["", "a/", "a/b/", "a/b/c/", "a/d/", "e/", "e/f/g/"]
    files = {}
    for i in range(160):
        kept = [w for w in rng.choice(notices).split() if rng.random() < 0.85]
        text = " ".join(["license", *kept, *rng.choices(["river", "stone", "cloud"], k=rng.randrange(6))])
        name = rng.choice(["LICENSE", "COPYING.txt"]) if i % 8 == 0 else f"file{i}.py"
        files[rng.choice(folders) + name] = text if i % 8 == 0 or i % 3 == 0 else "nothing to see"
    want = expected(files)
    rows = licenses.scan(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert len(rows) == len(files)
    for row in rows:
        license, cosine, source = want[row.path]
        assert (row.license, row.license_path) == (license, source), row.path
        assert row.cosine == (cosine and pytest.approx(cosine))
    kinds = Counter("none" if r.license is None else "own" if r.license_path == r.path else "inherited" for r in rows)
    assert len(kinds) >= 2 and kinds["own"] and kinds["inherited"]
