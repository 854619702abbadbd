"""The grid's fit and score against a plain-Python TF-IDF and Complement NB on the same split.

The tickets are made up for the test: three queues with their own words, shared
noise words, copies of one ticket id, a null subject, odd whitespace, stop words,
an unlabelled ticket and one in another language.
"""

import math
import random
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from queuewise.functions.text import STOP_WORDS, TOKEN_PATTERN, WHITESPACE_RUN
from queuewise.plans.engine import RoutingConfig
from queuewise.plans.experiments import GridStudy
from queuewise.sources.tickets import TAG_COLUMNS, TICKET_COLUMNS

WORDS = {
    "billing": ["invoice", "refund", "charge", "payment", "card", "plan"],
    "tech": ["server", "crash", "error", "login", "timeout", "restart"],
    "sales": ["price", "quote", "demo", "trial", "licence", "discount"],
}
NOISE = ["please", "help", "urgent", "today", "account", "thanks", "café", "x1"]

CONFIGS = [
    RoutingConfig("Dummy most frequent", is_dummy=True, position=1),
    RoutingConfig("Subject + Body", "subject_body", 20000, 1, 2, 0.1, False, 2),
    RoutingConfig("Small vocabulary", "subject_body", 6, 1, 2, 0.1, False, 3),
    RoutingConfig("Body only", "body", 20000, 1, 1, 0.5, False, 4),
]


def _tickets():
    rnd = random.Random(7)
    rows = []
    tid = 0
    for queue, words in WORDS.items():
        for _ in range(24 if queue == "billing" else 16):
            tid += 1
            pick = rnd.choices(words, k=rnd.randint(0, 3)) + rnd.choices(NOISE + ["the", "and"], k=rnd.randint(0, 3))
            rnd.shuffle(pick)
            subject = " ".join(pick[:2]) if pick else None
            body = "\t ".join(rnd.choices(words + NOISE, k=rnd.randint(1, 6))) + "   " + rnd.choice(NOISE)
            rows.append([tid, queue, subject, body, "en" if tid % 9 else "EN"])
    rows.append([tid + 1, None, "invoice", "refund please", "en"])
    rows.append([tid + 2, "tech", "server", "crash", "de"])
    rows.append(list(rows[3]))
    out = []
    for t, queue, subject, body, lang in rows:
        rec = {c: None for c in TICKET_COLUMNS}
        rec.update(ticket_id=t, created_at="2024-01-01 00:00:00", account_id=1, subject=subject, body=body,
                   queue=queue, priority="low", language=lang)
        out.append(rec)
    return out


def _clean(s):
    if s is None:
        return ""
    return regex.sub(WHITESPACE_RUN, " ", s).strip(" ")


def _tokens(s):
    stop = set(STOP_WORDS)
    return [t for t in regex.findall(TOKEN_PATTERN, s.lower()) if t not in stop]


def _terms(tokens, lo, hi):
    out = []
    for n in range(lo, hi + 1):
        out += [" ".join(tokens[i:i + n]) for i in range(len(tokens) - n + 1)]
    return Counter(out)


def _brute(docs, train_ids, test_ids, labels, cfg):
    field = {"subject_body": lambda d: _tokens(_clean(d["subject"])) + _tokens(_clean(d["body"])),
             "body": lambda d: _tokens(_clean(d["body"]))}[cfg.feature_mode]
    tf = {i: _terms(field(docs[i]), cfg.ngram_min, cfg.ngram_max) for i in set(train_ids) | set(test_ids)}
    dfreq, cf = Counter(), Counter()
    for i in train_ids:
        for t, c in tf[i].items():
            dfreq[t] += 1
            cf[t] += c
    cand = sorted((t for t in dfreq if dfreq[t] >= 2), key=lambda t: (-cf[t], t))
    vocab = cand[: cfg.max_features] if cfg.max_features else cand
    n = len(train_ids)
    idf = {t: math.log((1 + n) / (1 + dfreq[t])) + 1 for t in vocab}

    def vec(i):
        u = {t: (1 + math.log(c)) * idf[t] for t, c in tf[i].items() if t in idf}
        norm = math.sqrt(sum(v * v for v in u.values()))
        return {t: v / norm for t, v in u.items()} if norm > 0 else {}

    classes = sorted({labels[i] for i in train_ids})
    s = defaultdict(float)
    for i in train_ids:
        for t, v in vec(i).items():
            s[(labels[i], t)] += v
    total = {t: sum(s[(c, t)] for c in classes) for t in vocab}
    k = {(c, t): cfg.alpha + total[t] - s[(c, t)] for c in classes for t in vocab}
    z = {c: sum(k[(c, t)] for t in vocab) for c in classes}
    w = {key: -math.log(val / z[key[0]]) for key, val in k.items()}
    out = {}
    for i in test_ids:
        x = vec(i)
        scores = [sum(v * w[(c, t)] for t, v in x.items()) for c in classes]
        top = max(scores)
        tot = sum(math.exp(sc - top) for sc in scores)
        out[i] = (scores, [math.exp(sc - top) / tot for sc in scores], classes)
    return out


@pytest.fixture(scope="module")
def fitted(spark):
    schema = ", ".join(f"{c} {'long' if c in ('ticket_id', 'account_id') else 'string'}" for c in TICKET_COLUMNS)
    tickets = spark.createDataFrame([[r[c] for c in TICKET_COLUMNS] for r in _tickets()], schema)
    tickets = tickets.withColumn("created_at", F.to_timestamp("created_at"))
    grid = GridStudy(spark, tickets, lang="en", seeds=[42, 43])
    result = grid.fit(CONFIGS, keep_scores=True)
    return grid, result


def test_population_drops_unlabelled_other_language_and_copies(fitted):
    grid, _ = fitted
    ids = [r["ticket_id"] for r in grid.labelled.collect()]
    assert len(ids) == len(set(ids)) == 56


def test_scores_match_plain_python(fitted):
    grid, result = fitted
    docs = {r["ticket_id"]: r.asDict() for r in grid.labelled.collect()}
    labels = {i: d["queue"] for i, d in docs.items()}
    split = grid.split.collect()
    runs = {(r["sample_id"], r["method"]): r["run_id"] for r in result.runs.collect()}
    scored = {(r["run_id"], r["ticket_id"]): r for r in result.scored.collect()}
    preds = {(r["run_id"], r["ticket_id"]): r["prediction"] for r in result.predictions.collect()}
    checked = 0
    for seed in (42, 43):
        train = sorted(r["ticket_id"] for r in split if r["seed"] == seed and r["split"] == "train")
        test = sorted(r["ticket_id"] for r in split if r["seed"] == seed and r["split"] == "test")
        majority = min(Counter(labels[i] for i in train).items(), key=lambda kv: (-kv[1], kv[0]))[0]
        dummy = runs[(seed, "Dummy most frequent")]
        assert all(preds[(dummy, i)] == majority for i in test)
        for cfg in CONFIGS[1:]:
            run = runs[(seed, cfg.name)]
            want = _brute(docs, train, test, labels, cfg)
            for i in test:
                scores, probs, classes = want[i]
                row = scored[(run, i)]
                assert [s["queue"] for s in row["scores"]] == classes
                assert [s["score"] for s in row["scores"]] == pytest.approx(scores, abs=1e-9)
                assert [s["probability"] for s in row["scores"]] == pytest.approx(probs, abs=1e-9)
                best = max(scores)
                allowed = {c for c, s in zip(classes, scores) if s >= best - 1e-8}
                assert row["prediction"] in allowed
                checked += 1
    assert checked == 2 * 3 * len(test)
