"""Spelling variants against a comparison of all words, over small made-up texts."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from tripflow.llm import spelling_variants as variants
from tripflow.llm.acceptor import Acceptor, one_edit_apart


def one_edit(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing one letter of ``a`` gives ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = sum(1 for _ in itertools.takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def test_acceptors_meet_in_every_pair_one_edit_apart():
    pick = random.Random(1)
    for _ in range(40):
        left, right = (sorted({"".join(pick.choices("abc", k=pick.randint(0, 6))) for _ in range(50)}) for _ in "ab")
        found = sorted(one_edit_apart(Acceptor(left), Acceptor(right)))
        assert found == [(i, j) for i, a in enumerate(left) for j, b in enumerate(right) if one_edit(a, b)]
    assert len(Acceptor(["walked", "walking", "talked", "talking"]).arcs) < 14


def made_up_texts() -> list[str | None]:
    """Made-up words of few letters, some of them damaged, with marks and odd rows between them."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abéÉ", k=pick.randint(5, 8))) for _ in range(150)]
    drawn = pick.choices(words, weights=[1 / (i + 1) for i in range(150)], k=20_000)
    for i in range(0, len(drawn), 7):
        at = pick.randrange(len(drawn[i]))
        drawn[i] = drawn[i][:at] + pick.choice(["", "b", "Az"]) + drawn[i][at + 1 :]
    drawn += ["z" * 50_000] * 5 + ["z" * 49_999] * 25
    drawn += ["variant"] * 125 + ["variants"] * 25 + ["variantsy"] * 5
    pieces = [pick.choice(" .\n一-").join(drawn[i : i + 100]) for i in range(0, len(drawn), 100)]
    return [*pieces, None, "", pieces[0]]


def expected(texts: list[str | None]) -> dict[str, tuple]:
    counts: Counter[str] = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= 6)
    known = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        forms[word] = best if best and known[best] >= 5 * known[word] else None
    rows = {}
    for word in known:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, known[word], len(near[word]), known.get(forms[word]))
    return rows


@pytest.mark.parametrize("slice_words", [variants.SLICE_WORDS, 7])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, slice_words):
    monkeypatch.setattr(variants, "SLICE_WORDS", slice_words)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = variants.spelling_variants(docs).collect()
    wanted = expected(texts)
    assert len(rows) == len(wanted) > 150
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == wanted
    assert any(root != form for form, root, *_ in wanted.values() if form)


def test_a_table_without_words_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert variants.spelling_variants(docs).count() == 0
