"""Queries without reference SQL, checked by brute force, round trips and laws."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from qualis.functions.stemmer import stem
from qualis.plans import classify, questions, streams
from qualis.sources.tables import read_table


def test_stems_equal_python_stemmer_on_filtered_tokens(spark, small_dir):
    filtered = {(r["split"], r["Id"]): r["tokens"] for r in questions.filter_stop_words(spark, str(small_dir)).collect()}
    for r in questions.stem_question_tokens(spark, str(small_dir)).collect():
        assert r["stems"] == [stem(t) for t in filtered[(r["split"], r["Id"])]]


def test_tokens_are_stemmed_without_a_shuffle(spark, small_dir, capsys):
    questions.stem_question_tokens(spark, str(small_dir)).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_exported_stage_logs_round_trip(spark, small_dir, tmp_path):
    from qualis.operators import runlogs as R
    out = str(tmp_path / "export")
    docs = streams.export_stage_logs_json(spark, str(small_dir), out)
    compacted = streams.compact_stage_calls(spark, str(small_dir), str(tmp_path / "compact")).collect()
    by_run = {}
    for r in compacted:
        by_run.setdefault(r["run_id"], []).append(r)
    rows = docs.collect()
    assert {r["run_id"] for r in rows} == set(by_run)
    for r in rows:
        parsed = json.loads(r["content"])
        want = sorted(by_run[r["run_id"]], key=lambda x: x["stage_pos"])
        assert list(parsed) == [w["stage"] for w in want]
        for w in want:
            before, after, secs = parsed[w["stage"]]
            assert secs == w["duration_s"]
            for got, raw in ((before, w["before"]), (after, w["after"])):
                try:
                    assert got == json.loads(raw)
                except json.JSONDecodeError:
                    assert got == raw
    # The exported documents are valid stage logs again.
    files = docs.select(F.col("run_id").cast("string").alias("path"), "run_id", "content")
    assert R.stage_file_status(files).where("NOT valid").count() == 0


def test_random_split_covers_every_row_once(spark, small_dir):
    split = classify.random_split_dataset(spark, str(small_dir))
    rows = read_table(spark, str(small_dir), "train_questions").count()
    assert split.count() == rows
    share = split.where("side = 'train'").count() / rows
    assert 0.55 < share < 0.85


def test_random_folds_repeat_with_a_seed(spark, small_dir):
    a = classify.cross_validate_random_folds(spark, str(small_dir), seed=7).collect()
    b = classify.cross_validate_random_folds(spark, str(small_dir), seed=7).collect()
    assert sorted(a) == sorted(b)
    assert sum(r["chosen"] for r in a) == 1
    assert all(0 <= r["mean_f1"] <= 1 for r in a)


def _tokens(title, body, words):
    text = ((title or "") + " " + (body or "")).lower()
    return [t for t in re.findall(r"[a-z0-9_]+", text) if t not in words]


def test_auc_tuning_against_brute_force(spark, small_dir):
    """Recompute the AUC-tuned job with plain Python: split, folds, fits, scores, ROC area."""
    import hashlib
    import math
    from collections import Counter
    words = {r["word"].lower() for r in read_table(spark, str(small_dir), "stop_words").collect()}
    rows = [r for r in read_table(spark, str(small_dir), "train_questions").collect() if r["Y"] is not None]
    docs = [(r["Id"], r["Y"], _tokens(r["Title"], r["Body"], words)) for r in rows]

    def h(prefix, i):
        return int(hashlib.md5(f"{prefix}{i}".encode()).hexdigest()[:8], 16)

    labels = sorted(Counter(y for _, y, _ in docs).items(), key=lambda kv: (-kv[1], kv[0]))
    index = {y: i for i, (y, _) in enumerate(labels)}
    tf = Counter(t for _, _, ts in docs for t in ts)
    vocab = {t for t, _ in sorted(tf.items(), key=lambda kv: (-kv[1], kv[0]))[:262144]}

    def fit(rows_):
        n = Counter(index[y] for _, y, _ in rows_)
        T = Counter((index[y], t) for _, y, ts in rows_ for t in ts if t in vocab)
        Tc = Counter()
        for (c, _), v in T.items():
            Tc[c] += v
        return n, T, Tc

    def predict(model, ts, a):
        n, T, Tc = model
        N, K, V = sum(n.values()), len(index), len(vocab)
        best, arg = None, 0
        for c in range(K):
            def ln(x):
                return math.log(x) if x > 0 else float("-inf")
            s = ln(n[c] + a) - ln(N + K * a)
            for t in ts:
                if t in vocab:
                    s += ln(T[(c, t)] + a) - ln(Tc[c] + V * a)
            if best is None or s > best:
                best, arg = s, c
        return arg

    def auc(pairs):
        pos = [p for p, y in pairs if y != 0]
        neg = [p for p, y in pairs if y == 0]
        if not pos or not neg:
            return None
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        return wins / (len(pos) * len(neg))

    part = [d for d in docs if h("1234:", d[0]) % 100 < 70]
    rest = [d for d in docs if h("1234:", d[0]) % 100 >= 70]
    grid = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    means = []
    for a in grid:
        vals = []
        for f in range(3):
            model = fit([d for d in part if h("fold:", d[0]) % 3 != f])
            held = [d for d in part if h("fold:", d[0]) % 3 == f]
            vals.append(auc([(predict(model, ts, a), index[y]) for _, y, ts in held]) or 0.0)
        means.append(sum(vals) / 3)
    best = max(range(len(grid)), key=lambda g: (means[g], -g))
    model = fit(part)
    preds = [(predict(model, ts, grid[best]), index[y]) for _, y, ts in rest]
    got = classify.tune_smoothing_auc(spark, str(small_dir)).first()
    assert got["smoothing"] == grid[best]
    assert abs(got["area_under_roc"] - auc(preds)) < 1e-9
    assert abs(got["accuracy"] - sum(p == y for p, y in preds) / len(preds)) < 1e-9


def test_stage_duration_quantiles_within_rank_bounds(spark, mid_dir):
    from qualis.plans import runs
    stages = runs.parse_stage_logs(spark, str(mid_dir)).collect()
    by = {}
    for r in stages:
        by.setdefault(r["stage"], []).append(r["duration_s"])
    got = runs.approx_stage_duration_quantiles(spark, str(mid_dir)).collect()
    assert {r["stage"] for r in got} == set(by)
    for r in got:
        vals = sorted(by[r["stage"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r["stage"], q, v)


def test_stemmed_job_against_brute_force(spark, small_dir):
    """The stemmed tuned job recomputed in plain Python: tokens, stems, hash folds, grid, refit, metrics."""
    import hashlib
    import math
    from collections import Counter
    words = {r["word"].lower() for r in read_table(spark, str(small_dir), "stop_words").collect()}

    def docs_of(table):
        return [(r["Id"], r["Y"], [stem(t) for t in _tokens(r["Title"], r["Body"], words)])
                for r in read_table(spark, str(small_dir), table).collect() if r["Y"] is not None]

    train, valid = docs_of("train_questions"), docs_of("valid_questions")
    labels = sorted(Counter(y for _, y, _ in train).items(), key=lambda kv: (-kv[1], kv[0]))
    index = {y: i for i, (y, _) in enumerate(labels)}
    tf = Counter(t for _, _, ts in train for t in ts)
    vocab = {t for t, _ in sorted(tf.items(), key=lambda kv: (-kv[1], kv[0]))[:262144]}
    K, V = len(index), len(vocab)

    def ln(x):
        return math.log(x) if x > 0 else float("-inf")

    def fit(rows_):
        n = Counter(index[y] for _, y, _ in rows_)
        T = Counter((index[y], t) for _, y, ts in rows_ for t in ts if t in vocab)
        Tc = Counter()
        for (c, _), v in T.items():
            Tc[c] += v
        return n, T, Tc

    def predict(model, ts, a):
        n, T, Tc = model
        N = sum(n.values())
        scores = []
        for c in range(K):
            s = ln(n[c] + a) - ln(N + K * a)
            for t in ts:
                if t in vocab:
                    s += ln(T[(c, t)] + a) - ln(Tc[c] + V * a)
            scores.append(s)
        return max(range(K), key=lambda c: (scores[c], -c))

    def f1(pairs):
        s, p, tp = Counter(y for y, _ in pairs), Counter(q for _, q in pairs), Counter(y for y, q in pairs if y == q)
        return sum(s[c] * 2 * tp[c] / (s[c] + p[c]) for c in s) / len(pairs)

    fold = {d[0]: int(hashlib.md5(f"fold:{d[0]}".encode()).hexdigest()[:8], 16) % 3 for d in train}
    grid = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    means = []
    for a in grid:
        vals = []
        for f in range(3):
            model = fit([d for d in train if fold[d[0]] != f])
            vals.append(f1([(index[y], predict(model, ts, a)) for i, y, ts in train if fold[i] == f]))
        means.append(sum(vals) / 3)
    best = max(range(len(grid)), key=lambda g: (means[g], -g))
    model = fit(train)
    names = {i: y for y, i in index.items()}
    pairs = [(y, names[predict(model, ts, grid[best])]) for _, y, ts in valid]
    got = classify.classify_questions_stemmed(spark, str(small_dir)).first()
    assert got["smoothing"] == grid[best]
    assert abs(got["accuracy"] - sum(y == q for y, q in pairs) / len(pairs)) < 1e-9
    assert abs(got["weighted_f1"] - f1(pairs)) < 1e-9


def test_stemmed_vocabulary_against_brute_force(spark, small_dir):
    from collections import Counter, defaultdict
    words = {r["word"].lower() for r in read_table(spark, str(small_dir), "stop_words").collect()}
    tf, df, surface = Counter(), Counter(), defaultdict(set)
    for r in read_table(spark, str(small_dir), "train_questions").collect():
        if r["Y"] is None:
            continue
        toks = _tokens(r["Title"], r["Body"], words)
        stems = [stem(t) for t in toks]
        tf.update(stems)
        df.update(set(stems))
        for t, s in zip(toks, stems):
            surface[s].add(t)
    order = sorted(tf, key=lambda s: (-tf[s], s.encode("utf-8")))[:262144]
    want = [(i, s, tf[s], df[s], len(surface[s])) for i, s in enumerate(order)]
    got = sorted(tuple(r) for r in questions.stemmed_vocabulary(spark, str(small_dir)).collect())
    assert got == want
