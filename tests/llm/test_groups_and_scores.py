"""Near duplicates, mixing, shards and the two classifiers on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripflow.llm import extendible_sharding, fair_mixing, fingerprints, preference_quality, toxicity
from tripflow.llm.components import components
from tripflow.llm.logistic import fit_logistic

SCHEMA = "doc_id long, text string, source string, path string, size string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "p", "z") for i, t, s in rows], SCHEMA)


@pytest.mark.parametrize("crowded", [fingerprints.CROWDED, 20])
def test_links_join_what_all_pairs_join(spark, crowded):
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 1 << 64, 60, np.uint64)
    chain = [codes[0]]
    for _ in range(400):  # A dense group and a long chain of few changed bits.
        chain.append(chain[rng.integers(len(chain))] ^ np.uint64(1 << int(rng.integers(0, 64))) ^ np.uint64(1))
    codes = np.unique(np.concatenate([codes, np.array(chain, np.uint64)]))
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    group = np.arange(len(codes))
    while True:
        low = np.where(near, group[None, :], len(codes)).min(axis=1)
        if (low == group).all():
            break
        group = low
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint long")
    rows = components(fingerprints.links(table, crowded=crowded)).collect()
    found = {r["member"]: r["component"] for r in rows}
    named = [found.get(int(c), int(c)) for c in codes.view(np.int64)]
    assert len(rows) == len(found)
    assert len(set(zip(named, group.tolist()))) == len(set(named)) == len(set(group.tolist()))


def test_near_duplicates(spark):
    text = " ".join(random.Random(1).choices("abcdefghijklmnop", k=400))
    docs = _docs(spark, [(5, text, None), (3, text.upper(), "s"), (9, None, "s"), (8, "", "s"), (1, "a b", "s"), (1, "a b", "s")])
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in fingerprints.near_duplicates(docs).collect()}
    assert found[5][1] == found[3][1] == 3
    assert found[9] == found[8] == (0, 8)
    assert sorted(r["doc_id"] for r in fingerprints.without_near_duplicates(docs).collect()) == [1, 1, 3, 8]
    assert fingerprints.near_duplicates(docs.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 40), ["b", "a", "c", None][min(3, i % 7)]) for i in range(3000)]
    docs = _docs(spark, rows + rows[:5])
    sized = fair_mixing.sizes(docs)
    plans = [fair_mixing.plan_mix(sized, slice_rows=n, block_bits=b) for n, b in ((50, 10), (50, 2), (100_000, 10))]
    plan, *others = ({r["source"]: r.asDict() for r in p.collect()} for p in plans)
    assert all(plan == other for other in others)
    sizes = {s: plan[s]["source_size"] for s in ("a", "b", "c", None)}
    targets, weights = dict.fromkeys(sizes, 0.0), {"a": 5, "b": 2, "c": 1, None: 5}
    capped: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        share = {s: left * w / sum(weights[x] for x in weights if x not in capped) for s, w in weights.items()}
        over = {s for s in share if s not in capped and share[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    targets = {s: 3 * sizes[s] if s in capped else share[s] for s in sizes}
    mixed = fair_mixing.mixed(docs)
    assert mixed.columns == docs.columns
    taken = mixed.groupBy("source").agg(F.sum(F.size(F.filter(F.split("text", " "), lambda w: w != ""))).alias("n"))
    taken = {r["source"]: r["n"] for r in taken.collect()}
    for source, target in targets.items():
        assert abs(plan[source]["target"] - target) < 1e-6 * target
        assert abs(taken[source] - target) <= 120
    assert fair_mixing.mixed(docs.limit(0)).count() == 0


def test_shards_fit_and_only_large_ones_split(spark):
    rows = [(i, "x" * (i % 50), "s") for i in range(2000)] + [(-1, None, "s"), (-2, "y" * 5000, "s")]
    docs = _docs(spark, rows + [(7000, "z" * 100, "s")] * 60)
    found = extendible_sharding.sharded(docs, 1000)
    assert found.columns == [*docs.columns, "shard", "depth", "shard_bytes"]
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))
    shards = {r["shard"]: (r["n"], r["rows"]) for r in found.groupBy("shard").agg(size.alias("n"), F.count("*").alias("rows")).collect()}
    assert sum(rows for _, rows in shards.values()) == len(rows) + 60
    whole = {s: n for s, (n, _) in shards.items() if "-" not in s}
    assert all(n <= 1000 or shards[s][1] == 1 for s, n in whole.items())
    bits = {s.split("-")[0] for s in shards}
    assert not any(a != b and b.startswith(a) for a in bits for b in bits)
    for shard in whole:  # A shard and its sibling together were too large.
        parent = shard[:-1]
        assert sum(n for s, (n, _) in shards.items() if s.startswith(parent)) > 1000
    assert extendible_sharding.sharded(docs.limit(0), 1000).count() == 0


def test_mix_takes_the_documents_whose_stamps_come_first(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(1, 30), rng.choice("aaab")) for i in range(400)]
    sized = fair_mixing.sizes(_docs(spark, rows))
    queues: dict = {}
    for r in sorted(sized.collect(), key=lambda r: r["key"]):
        queues.setdefault(r["source"], []).append((r["key"], r["size"]))
    plan = {r["source"]: r for r in fair_mixing.plan_mix(sized, slice_rows=20, block_bits=1).collect()}
    stamps = []
    for source, queue in queues.items():
        sent = 0
        for turn in range(fair_mixing.MAX_REPEATS):
            for key, size in queue:
                stamps.append(((sent + size / 2) / plan[source]["target"], source, turn, key, size))
                sent += size
    last, left = {}, sum(r["target"] for r in plan.values())
    for _, source, turn, key, size in sorted(stamps):
        if size / 2 > left:
            break
        last[source] = (turn, key)
        left -= size
    assert {s: (r["passes"], r["last_key"]) for s, r in plan.items()} == last


def test_written_shards_are_one_file_each(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extendible_sharding, "TASK_SHARDS", 2)
    docs = _docs(spark, [(i, "x" * (i % 50), "s") for i in range(600)] + [(1, "y" * 400, None)] * 9)
    folder = tmp_path / "shards"
    extendible_sharding.write_shards(docs, str(folder), 1000)
    files = [f.parent.name for f in folder.glob("*/*.parquet")]
    assert len(files) == len(set(files)) > 12
    read = spark.read.option("basePath", str(folder)).parquet(str(folder))
    assert sorted(read.select("doc_id", "text").collect()) == sorted(docs.select("doc_id", "text").collect())
    size = read.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n"))
    assert size.agg(F.max("n")).first()[0] <= 1000


def test_parts_of_equal_copies_fit(spark):
    copies = [(1, "x" * 600, "s")] * 3 + [(2, "y" * 300, "s")] * 10 + [(3, "z" * 5000, "s")] * 2
    others = [(i, "w" * 10, "s") for i in range(10, 25)]
    docs = _docs(spark, [row for pair in zip(copies, others) for row in pair])
    size = F.sum(F.octet_length("text"))
    found = extendible_sharding.sharded(docs, 1000).groupBy("shard", "shard_bytes").agg(size.alias("n"), F.count("*").alias("rows"))
    shards = found.collect()
    assert sum(r["rows"] for r in shards) == 30
    assert all(r["n"] == r["shard_bytes"] and (r["n"] <= 1000 or r["rows"] == 1) for r in shards)
    assert sorted(r["n"] for r in shards if "-" in r["shard"]) == [600] * 5 + [900] * 2 + [5000] * 2


def _labelled(spark, kind):
    """Made-up documents; every fifth is bad: junk symbols for quality, an invented insult for toxicity."""
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(1500):
        bad = i % 5 == 0
        words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(rng.randint(20, 200))]
        if bad and kind == "quality":
            words = [w + "###" for w in words]
        elif bad:
            words[rng.randrange(len(words))] = rng.choice(["zorgling", "zorgs", "Vexnard!"])
        docs.append((i, " ".join(words), "s"))
        labels.append((i, None if i % 11 == 0 else int(bad) if kind == "toxic" else int(not bad)))
    docs += [(-1, None, None), (-2, "", "s"), (-2, "", "s")]
    return _docs(spark, docs), spark.createDataFrame(labels, f"doc_id long, {kind} int")


def _accuracy(scores, labels, kind, threshold):
    held_out = scores.join(labels, "doc_id").filter((F.col("doc_id") % 4 == 1) & F.col(kind).isNotNull())
    right = (F.col("score") >= threshold) == (F.col(kind) == 1)
    return held_out.agg(F.avg(right.cast("int"))).first()[0]


def test_quality_on_held_out_rows(spark):
    docs, labels = _labelled(spark, "quality")
    held_out = F.col("doc_id") % 4 == 1
    scores = preference_quality.quality_scores(docs, labels, held_out)
    assert scores.count() == docs.count()
    assert _accuracy(scores, labels, "quality", preference_quality.AT_THRESHOLD) > 0.97
    unlabelled = preference_quality.quality_scores(docs, labels.limit(0), held_out)
    assert {r["score"] for r in unlabelled.select("score").distinct().collect()} == {1.0}
    assert preference_quality.quality_scores(docs.limit(0), labels, held_out).count() == 0


def test_quality_is_learned_from_all_labelled_rows(spark):
    """Made-up texts; the only bad ones come last in the order of hashed ids."""
    rank = F.row_number().over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    rows = spark.range(20_300).withColumnRenamed("id", "doc_id").withColumn("quality", (rank <= 20_000).cast("int"))
    docs = rows.withColumn("text", F.when(F.col("quality") == 1, "ab cd ef").otherwise("ab### cd### ef###"))
    scores = preference_quality.quality_scores(docs, rows, F.lit(False)).join(rows, "doc_id")
    right = (F.col("score") >= preference_quality.AT_THRESHOLD) == (F.col("quality") == 1)
    assert scores.filter(right).count() == 20_300


def test_quality_weights_match_a_fit_over_all_pairs(spark, monkeypatch):
    x = np.random.default_rng(2).random((150, len(preference_quality.FEATURES))).astype(np.float32)
    good = x[:, 0] + x[:, 1] > 0.6
    rows = [(i, bool(g), row.tolist()) for i, (g, row) in enumerate(zip(good, x))]
    labelled = spark.createDataFrame(rows, "doc_id long, good boolean, features array<float>")
    n_good, n_bad = int(good.sum()), int((~good).sum())
    assert n_bad < n_good
    model = preference_quality.fit_quality(labelled, n_good, n_bad)
    cut = model.cut(pa.array(x.ravel())).astype(float)
    pairs = (cut[good][:, None] - cut[~good][None, :]).reshape(-1, cut.shape[1])
    expected = fit_logistic(pairs, np.ones(len(pairs)), penalty=n_good / preference_quality.PAIRS_PER_ROW)
    assert model.weights == pytest.approx(expected, abs=1e-3)
    # In smaller blocks, each good document is still in one, and each block has bad ones.
    monkeypatch.setattr(preference_quality, "BLOCK_ROWS", 10)
    blocks = preference_quality._blocks(labelled, n_good, n_bad).collect()
    assert len(blocks) > 5 and all(b["worse"] for b in blocks)
    assert sorted(v for b in blocks for v in b["better"]) == sorted(x[good].ravel().tolist())


def test_toxicity_on_held_out_rows(spark):
    docs, labels = _labelled(spark, "toxic")
    held_out = F.col("doc_id") % 4 == 1
    scores = toxicity.toxicity_scores(docs, labels, held_out)
    assert scores.count() == docs.count()
    assert _accuracy(scores, labels, "toxic", 0.5) > 0.97
    unlabelled = toxicity.toxicity_scores(docs, labels.limit(0), held_out)
    assert unlabelled.agg(F.max("score")).first()[0] < 1e-9
    assert toxicity.toxicity_scores(docs.limit(0), labels, held_out).count() == 0
