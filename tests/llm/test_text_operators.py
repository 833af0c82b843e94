"""Rules, language model, token store, token counts and leaks against plain Python. All texts are made up."""

from __future__ import annotations

import math
import os
import random
import time
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tripflow.llm import (
    batches,
    context_tree,
    decontamination,
    language_model,
    rule_ledger,
    token_counts,
    token_store,
    toxicity,
)
from tripflow.llm.key_table import KeyTable
from tripflow.llm.perfect_hash import PerfectHash
from tripflow.llm.stage import new_path

SCHEMA = "doc_id long, text string, lang string, source string, words int, body string"
SYLLABLES = ["ka", "lo", "mi", "ter", "san", "é", "ru"]


def _prose(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]
    return "".join(w + rng.choice([" ", " ", " ", "\n", "  "]) for w in words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    made = [_prose(rng, rng.choice([3, 60, 200])) for _ in range(30)]
    same = "one two three\n" * 40
    return [*made, made[0], None, "", " \t\n", "A", "A B", "###", same, _prose(rng, 30_000), "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with repeated rows and further columns whose names operators use themselves."""
    rows = [(i, t, None, "s", 1, "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_rule_measurements(docs, texts):
    def plain(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        chars = sum(map(len, words))
        again = chars - len(re.sub(r"[\x20\x09-\x0D]", "", "".join(set(lines))))
        return len(words), chars, symbols, len(lines) - len(set(lines)), again, len(covered)

    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words"]
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in rule_ledger.ledger(docs).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_repeated_lines_count_by_their_length(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"A short line\n{long}\nA short line"), (2, f"{long}\nA short line\n{long}")]
    found = rule_ledger.ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    only_lines = rule_ledger.Policy(3, ("repeated_lines",))
    assert [r[0] for r in found.filter(rule_ledger.passes(only_lines)).select("doc_id").collect()] == [1]
    assert [r[0] for r in found.filter(rule_ledger.passes(rule_ledger.STRICT)).select("doc_id").collect()] == [1]


def test_policies_and_ablation(docs):
    rows = rule_ledger.ledger(docs)
    kept = rule_ledger.keep(docs)
    assert kept.columns == docs.columns
    assert kept.count() == rows.filter(rule_ledger.passes(rule_ledger.STRICT)).count() > 0
    for row in rule_ledger.ablation(rows, rule_ledger.STRICT).collect():
        others = tuple(r for r in rule_ledger.RULES if r != row["rule"])
        more = rows.filter(rule_ledger.passes(rule_ledger.Policy(3, others))).count()
        assert row["n_only"] == more - kept.count()
    assert rule_ledger.keep(docs.limit(0)).count() == 0


def test_language_model(docs, texts, monkeypatch):
    learn = F.col("doc_id") % 3 != 0
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    found = {r["doc_id"]: [r[n] for n in names] for r in language_model.score_documents(docs, learn).collect()}
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(counts.values())
    whole = math.log10(total + 0.1 * (len(counts) + 1))
    for i, words in tokens.items():
        n, known, learned, base, score = found[i]
        assert (n, known, learned) == (len(words), sum(w in counts for w in words), total)
        assert base == pytest.approx(sum(math.log10(counts[w] + 0.1) - whole for w in words))
        assert score < 0
    # Fewer keys sent to the tasks change where a statistic is looked up, not the scores.
    monkeypatch.setattr(language_model, "SENT_KEYS", 20)
    again = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs, learn).collect()}
    assert again == pytest.approx({i: row[-1] for i, row in found.items()})


def test_key_tables_are_sent_apart_from_the_function(docs, monkeypatch):
    sent, whole = [], type(docs).mapInArrow

    def noted(df, run, schema):
        sent.append(len(cloudpickle.dumps(run)))
        return whole(df, run, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", noted)
    table = KeyTable(np.arange(100_000), np.ones(100_000))
    found = language_model._looked_up(docs, table, table)
    assert found.filter("key IS NULL").count() == docs.count()
    assert len(sent) == 1 and sent[0] < 100_000


def test_context_tree_is_a_distribution():
    rng = np.random.default_rng(1)
    stream = rng.integers(97, 100, 400, dtype=np.uint8)
    depth = context_tree.DEPTH
    keys, counts = np.unique(context_tree.gram_keys(stream, np.arange(depth, 400)), return_counts=True)
    crown = context_tree.Crown(*context_tree.handed_up(keys, counts))
    for context in (int(keys[0]) >> 8, 0):
        every = (context << 8) + np.arange(256)
        asked = np.union1d(keys, every)
        held = np.zeros(len(asked))
        held[np.searchsorted(asked, keys)] = counts
        logs = context_tree.log_probabilities(asked, held, crown) if context else None
        if logs is not None:
            assert (10 ** logs[np.searchsorted(asked, every)]).sum() == pytest.approx(1)
    ours = context_tree.log_kt(np.array([0.0, 3.0, 70.0]), np.array([0.0, 1.0, 900.0]))
    log = math.lgamma
    exact = [log(a + 0.5) + log(b + 0.5) - log(a + b + 1) - math.log(math.pi) for a, b in ((0, 0), (3, 1), (70, 900))]
    assert ours == pytest.approx(exact, abs=1e-9)


def plain_context_tree(learned: list[bytes], asked: bytes) -> float:
    """Log10-probability of a text, by weighting each decision's contexts one at a time."""
    depth = context_tree.DEPTH
    counts: dict = {}

    def decisions(text: bytes):
        text = b"\n" * depth + text
        for at in range(depth, len(text)):
            bits = f"{text[at]:08b}"
            for place in range(8):
                yield text[at - depth : at], bits[:place], int(bits[place])

    for text in learned:
        for context, before, bit in decisions(text):
            for length in range(depth + 1):
                counts.setdefault((context[depth - length :], before), [0, 0])[bit] += 1
    longer = defaultdict(list)
    for context, before in counts:
        if context:
            longer[context[1:], before].append((context, before))

    def estimated(zeros: int, ones: int) -> float:
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    weighted, odds = {}, {}
    for node in sorted(counts, key=lambda n: -len(n[0])):
        own = estimated(*counts[node])
        if len(node[0]) == depth:
            weighted[node] = own
            continue
        below = sum(weighted[child] for child in longer[node])
        odds[node] = own - below
        weighted[node] = np.logaddexp(own, below) - math.log(2)

    total = 0.0
    for context, before, bit in decisions(asked):
        p = None
        for length in range(depth, -1, -1):
            node = context[depth - length :], before
            if node in counts:
                own = (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
                trust = 1.0 if p is None else 1 / (1 + math.exp(-max(-500.0, min(500.0, odds[node]))))
                p = trust * own + (0 if p is None else (1 - trust) * p)
        total += math.log10(0.5 if p is None else p)
    return total


@pytest.mark.parametrize("group_keys", [1 << 16, 50])
def test_scores_match_a_plain_context_tree(spark, monkeypatch, group_keys):
    monkeypatch.setattr(language_model, "GROUP_KEYS", group_keys)
    rng = random.Random(8)
    texts = [_prose(rng, 12) for _ in range(12)] + ["", "KA lo", "zzz \x7f", "ka " * 50]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs, F.col("doc_id") % 3 != 0).collect()}
    bodies = [b" ".join(t.encode().lower().split()) + b"\n" for t in texts]
    learned = [body for i, body in enumerate(bodies) if i % 3]
    assert found == pytest.approx({i: plain_context_tree(learned, body) for i, body in enumerate(bodies)})


def test_token_store_round_trip(spark, docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    store = new_path(spark, "store-test")
    id_bytes = token_store.write_store(docs, store, definition)
    wanted = docs.select("doc_id").union(spark.range(5000, 5050).select(F.col("id")))
    places = token_store.locate(wanted, store)
    read = token_store.read_documents(places, store, id_bytes, lambda ids: zlib.crc32(ids.tobytes()), "long")
    found = {r["doc_id"]: (r["n_tokens"], r["value"]) for r in read.collect()}
    plain = Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)
    ids = [np.array(e.ids + [token_store.END_ID], f"<u{id_bytes}") for e in plain]
    assert found == {i: (len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)}


def test_words_encode_as_whole_texts_do():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_store.WordEncoder(file.read())
    rng = random.Random(4)
    parts = ["a", "The", "don't", "7", "!!", ",", ".", ")", "é", "e\u0301", "İ", "中文", "<|endoftext|>", "<|EndOfText|>", "Σ", "LL", "'S", *" \n\x0b\x1c\x1f\x85\xa0\u180e\u200b\u2028\u3000"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000)]
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(e.ids, encoder.kind).tobytes() for e in plain]


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(PerfectHash.build(keys)(keys)) == list(range(5000))
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([7, 7], np.uint64))


@pytest.mark.parametrize("byte_pieces", [True, False])
def test_token_counts_match_library(docs, texts, byte_pieces):
    rng = random.Random(2)
    pieces = ["<unk>", *(f"<0x{i:02X}>" for i in range(256)), "▁", *"kalomites", *SYLLABLES, "▁ka", "▁lomi", "kalo", "ssan"]
    scored = tuple((p, -float(rng.randint(1, 6))) for p in dict.fromkeys(pieces))
    library = Tokenizer(models.Unigram(list(scored), unk_id=0, byte_fallback=byte_pieces))
    library.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    counter = token_counts.Counter(token_counts.UnigramVocabulary(scored, byte_pieces))
    more = ["".join(rng.choices("kalomi ▁☃𝕏\x1c\xa0", k=40)) for _ in range(300)]
    texts = [*texts, *more]
    assert counter.count(texts) == [len(e.ids) for e in library.encode_batch([t or "" for t in texts])]


def test_leaks_with_edits(spark, docs):
    rng = random.Random(8)
    items = [(i, _prose(rng, n)) for i, n in enumerate([1, 4, 9, 30, 30, 45, 60])] + [(7, None), (8, " ")]
    rows = [(100, None), (101, "")]
    for item, text in items[1:7]:
        words = text.split()
        for _ in range(len(words) // 5):
            words[rng.randrange(len(words))] = "changed"
        rows.append((item, "before it " + " ".join(words) + " after"))
    made = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontamination.BLOCK_BYTES, 500):
        found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(made, bench, block).collect()}
        assert {(i, i) for i in range(1, 7)} <= found
        assert all(item in (0, doc) for doc, item in found)
    assert {r["doc_id"] for r in decontamination.without_leaks(made, bench).collect()} == {100, 101}


def fewest_edits(item: list[str], text: list[str]) -> int:
    """Word edits between an item and its nearest passage of a text, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (word != other)))
    return min(row)


def test_hashing_selects_pairs_and_loses_few_at_the_limit():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    weights = [1 / (i + 1) for i in range(3000)]
    items = [(i, rng.choices(words, weights, k=(10, 20, 40, 80)[i % 4])) for i in range(120)]
    index = decontamination.Items([(i, " ".join(item)) for i, item in items])
    texts = []
    for _, item in items:
        edited = list(item)
        for place in sorted(rng.sample(range(len(item)), len(item) // 5), reverse=True):
            edited[place : place + 1] = rng.choice(([], ["new"], [edited[place], "new"]))
        texts.append(rng.choices(words, weights, k=15) + edited + rng.choices(words, weights, k=15))
    found = {(text, item): edits for text, item, edits, _ in index.find([" ".join(t) for t in texts])}
    exact = {(i, i): fewest_edits(item, texts[i]) for i, item in items}
    assert all(exact[i, i] <= len(item) // 5 for i, item in items)
    assert sum(pair in found for pair in exact) >= 0.95 * len(exact)
    assert all(edits == fewest_edits(items[item][1], texts[text]) for (text, item), edits in found.items())
    for n, meetings in index.meetings.items():
        of = [i for i, (_, item) in enumerate(items) if len(item) == n]
        met = {(a, b) for keys, held in meetings for k in set(keys) for a in held[keys == k] for b in held[keys == k] if a < b}
        assert len(met) < 0.05 * len(of) * (len(of) - 1) / 2 + 3


def test_shards_end_at_their_limit_and_start_after_each_other(spark, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_TEXT_BYTES", 4000)
    monkeypatch.setattr(batches, "TEXT_BYTES", 2000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    # A run of long texts among short ones.
    made = [(i, "some words, " * (150 if 40 <= i < 60 else 2)) for i in range(100)]
    store = new_path(spark, "store-test")
    token_store.write_store(spark.createDataFrame(made, "doc_id long, text string"), store, definition)
    stored = spark.read.parquet(f"{store}/documents").join(token_store.shard_starts(spark, store), "file").orderBy("doc_id").collect()
    expected = 0
    for row in stored:
        assert row["before"] + row["first"] == expected
        expected += row["n_tokens"]
    sizes: dict[str, int] = {}
    for row in stored:
        sizes[row["file"]] = sizes.get(row["file"], 0) + len(made[row["doc_id"]][1])
    assert len(sizes) > 5 and max(sizes.values()) < 4000 + 2000 + 1800


def test_repeated_windows_of_a_long_text_are_counted_exactly(spark):
    rng = random.Random(6)
    words = rng.choices([f"w{i}" for i in range(90)], k=400_000)
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    assert rule_ledger.ledger(docs).first()["n_repeat_words"] == len(covered)


def test_shouting_takes_linear_time():
    start = time.perf_counter()
    assert not toxicity.shouts("WORD " * 200_000)
    assert toxicity.shouts("WORD " * 200_000 + "!")
    assert not toxicity.shouts("fooBARS! Go! " * 50_000)
    assert time.perf_counter() - start < 1


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.leaks(docs, items).count() == decontamination.without_leaks(docs, items).count() == 0
    assert language_model.score_documents(docs, F.lit(True)).count() == 0
    pieces = token_counts.UnigramVocabulary.ranked(["<unk>", "a", "b"])
    assert token_counts.token_counts(docs, pieces).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        store = new_path(spark, "store-test")
        token_store.write_store(docs, store, file.read())
    assert token_store.locate(docs, store).count() == 0
