"""Language models, boilerplate lines and licence notices against plain loops over small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from hourbook.llm import language_id, licenses, line_dedup
from hourbook.llm.license_texts import NOTICE_NAMES, NOTICE_OPENINGS


def _symbols(text: str) -> list[str]:
    """Runs of four symbols, one for each letter and for each end of letters; "." stands for anything else."""
    runs = []
    for word in text.lower().split():
        spelled = "..." + "".join(x if x.isalpha() else "." for x in word) + "."
        runs += [spelled[i - 3 : i + 1] for i in range(3, len(spelled)) if spelled[i] != "." or spelled[i - 1] != "."]
    return runs


def _chance(runs: Counter, run: str) -> float:
    """Interpolated Kneser-Ney by its definition."""
    chance = 1e-4
    for order in range(1, 5):
        if order == 4:
            counts = runs
        else:
            counts = Counter(x[1:] for x in {r[-order - 1 :] for r in runs})
        around = {k: v for k, v in counts.items() if k[:-1] == run[-order:-1]}
        total = sum(around.values())
        if total:
            left = 1 - sum(max(v - language_id.DISCOUNT, 0) for v in around.values()) / total
            chance = max(around.get(run[-order:], 0) - language_id.DISCOUNT, 0) / total + left * chance
    return chance


def test_cross_entropy_by_definition():
    texts = {"a": "The cat, the mat and the o'clock hat; that's it.", "b": "Der Hut ist gut, und der Mut auch."}
    models = language_id.LanguageModels({k: language_id.count_windows(v) for k, v in texts.items()})
    for text in ["the hut", "Gut, that hat!", "x", "don't éa b2c"]:
        letters, entropies = models.score([text])
        runs = _symbols(text)
        assert letters[0] == len(runs)
        for language, found in zip(models.languages, entropies[0], strict=True):
            known = Counter(_symbols(texts[language]))
            assert found == pytest.approx(-sum(math.log(max(_chance(known, r), 1e-9)) for r in runs) / len(runs), abs=0.01)


def test_learning_reads_whole_texts(spark):
    # Made-up texts: their first 30,000 characters are digits, so only the rest tells the languages apart.
    said = {"en": "the cat sat on the mat and looked at the sea ", "fr": "le chat est sur la table et regarde la mer "}
    rows = [(i, lang, "0 " * 15_000 + said[lang] * 3) for i, lang in enumerate(["en", "fr"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    found = language_id.identify(docs, language_id.learn_models(docs)).collect()
    assert all(r.lang == r.lang_pred and not r.rejected for r in found)


def test_boilerplate_by_plain_counting(spark):
    rng = random.Random(3)
    lines = [f"Sentence number {i} of this made-up site." for i in range(60)] + ["Home", "About us", "Menu"]
    pages = {i: (rng.choice(["a.org", "b.org", "b.org", "b.org"]), rng.choices(lines, k=rng.randrange(12))) for i in range(300)}
    carrying, totals = defaultdict(set), Counter(host for host, _ in pages.values())
    for i, (host, own) in pages.items():
        for line in own:
            carrying[host, line].add(i)

    def goes(host: str, line: str) -> bool:
        short = len(line.split()) <= 3 and line[-1] not in ".!?"
        return len(carrying[host, line]) >= 3 and len(carrying[host, line]) > (0.3 if short else 0.1) * totals[host]

    rows = [(i, f"https://{host}/{i}", "".join(f"<p>{x}</p>" for x in own)) for i, (host, own) in pages.items()]
    found = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "page_id bigint, url string, html string"), most_share=0.1)
    want = {i: "\n".join(x for x in own if not goes(host, x)) for i, (host, own) in pages.items()}
    assert any(goes(*x) for x in carrying) and {r.page_id: r.text for r in found.collect()} == want


def test_notices_by_plain_search(spark):
    rng = random.Random(4)
    known = {re.sub(r"\W+", " ", f"{o} {n}".lower()).strip(): k for k, names in NOTICE_NAMES.items() for n in names for o in NOTICE_OPENINGS}
    spelled = sorted(known)
    texts = []
    for _ in range(200):
        picked = [rng.choice(spelled) for _ in range(rng.randrange(4))]
        texts.append((picked, "\n".join(rng.choice([str.upper, str.title, str])(x).replace(" ", rng.choice([" ", "  ", " - "])) + rng.choice(["", ".", " !"]) for x in picked)))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.notices for r in licenses.find_licenses(docs).collect()}
    for i, (picked, _) in enumerate(texts):
        assert found[i] == sorted({known[x] for x in picked if re.search(licenses.NOTICE_WORD, x)})
