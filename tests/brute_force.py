"""Plain Python reference implementations of the jobs, for tables that fit in memory."""

import csv
import math
from collections import Counter, defaultdict
from functools import cache
from typing import NamedTuple

import numpy as np

from tests.made_up import HEADER

_MASK = 2**32 - 1


@cache
def bucket(token, buckets=1000):
    """Return the signed 32-bit MurmurHash3 of a token with seed 42, modulo the bucket count."""

    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) & _MASK

    data, state = token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        scrambled = int.from_bytes(block, "little") * 0xCC9E2D51 & _MASK
        state ^= rotate_left(scrambled, 15) * 0x1B873593 & _MASK
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & _MASK
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _MASK
    return (state - (state >> 31 << 32)) % buckets


def _strip_tags(line):
    stripped = ""
    while "<" in line and ">" in line.partition("<")[2]:
        before, _, rest = line.partition("<")
        stripped = stripped + before
        line = rest.partition(">")[2]
    return stripped + line


def _strip_url(word):
    starts = [word[:-1].find(prefix) for prefix in ("http://", "https://", "www.")]
    return word[: min((start for start in starts if start >= 0), default=len(word))]


def strip_tags_and_urls(text):
    untagged = " ".join(map(_strip_tags, text.split("\n")))
    return " ".join(map(_strip_url, untagged.split()))


def parse_line(line):
    """Return the six values of a well-formed CSV line, or None. The line must round-trip exactly."""
    values = next(csv.reader([line]), [])
    rest = line + ","
    for value in values:
        quoted = '"' + value.replace('"', '""') + '"'
        serialized = quoted if rest.startswith('"') or '"' in value else value
        if not rest.startswith(serialized + ","):
            return None
        rest = rest[len(serialized) + 1 :]
    return values if len(values) == 6 and not rest and line != HEADER else None


def typed_post(line):
    """Return the id, target and four string fields of a valid CSV line, or None."""

    def is_ascii_digits(text):
        return text.isascii() and text.isdigit()

    target, post_id, *strings = parse_line(line) or ["", ""]
    if is_ascii_digits(post_id) and len(post_id) <= 18:
        if target == "" or all(map(is_ascii_digits, target.split(".", 1))):
            return (
                int(post_id),
                float(target) if target else None,
                *(s or None for s in strings),
            )
    return None


class Example(NamedTuple):
    post: dict
    features: dict


class Model(NamedTuple):
    intercept: float
    weights: dict

    def log_odds(self, example):
        terms = (
            value * self.weights.get(key, 0) for key, value in example.features.items()
        )
        return self.intercept + sum(terms)

    def p_positive(self, example):
        return (1 + math.tanh(self.log_odds(example) / 2)) / 2

    def uncertainty(self, example):
        return round(0.5 - abs(self.p_positive(example) - 0.5), 9)

    def objective(self, examples, c):
        neg_margins = [
            self.log_odds(e) * (1 - e.post["target"] / 2)
            for e in filter_labelled(examples)
        ]
        return (
            sum(w * w for w in self.weights.values()) / 2
            + c * np.logaddexp(0, neg_margins).sum()
        )

    def metrics(self, examples):
        examples = filter_labelled(examples)
        confusion = Counter(
            (e.post["target"] == 4, self.log_odds(e) > 0) for e in examples
        )
        n_errors = confusion[True, False] + confusion[False, True]
        p_true = [abs(1 - e.post["target"] / 4 - self.p_positive(e)) for e in examples]
        return {
            "acc": 1 - n_errors / len(examples),
            "f1_neg": 2
            * confusion[False, False]
            / (2 * confusion[False, False] + n_errors),
            "f1_pos": 2
            * confusion[True, True]
            / (2 * confusion[True, True] + n_errors),
            "loss": -np.log(np.clip(p_true, 1e-15, 1 - 1e-15)).mean(),
        }


def filter_labelled(examples):
    return [example for example in examples if example.post["target"] in (0, 4)]


def fit_exact_model(examples, c):
    """Return the exact minimiser of the training objective, using Newton's method."""
    examples = filter_labelled(examples)
    keys = sorted({key for example in examples for key in example.features})
    x = np.array(
        [[1] + [example.features.get(key, 0) for key in keys] for example in examples]
    )
    y = np.array([example.post["target"] / 4 for example in examples])
    penalty_mask = np.array([0] + [1] * len(keys))
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = (1 + np.tanh(x @ w / 2)) / 2
        gradient = c * x.T @ (p - y) + penalty_mask * w
        if np.abs(gradient).max() < 1e-9:
            return Model(w[0], dict(zip(keys, w[1:])))
        w -= np.linalg.solve(
            c * (x.T * (p * (1 - p))) @ x + np.diag(penalty_mask), gradient
        )
    raise AssertionError("Newton's method did not converge")


class ReferencePipeline:
    """Cleaning, featurization, labelling and the learning loop over tables held as lists of dicts."""

    def __init__(self, tables):
        def get_sorted_entries(table_name):
            return sorted(tables[table_name], key=lambda entry: entry["entry_id"])

        self.init, self.test, self.pool = (
            tables[f"{s}_posts"] for s in ("init", "test", "pool")
        )
        self.emoticons = [
            (entry["symbol"], entry["meaning"])
            for entry in get_sorted_entries("emoticons")
        ]
        self.slang = {
            entry["term"]: entry["expansion"]
            for entry in get_sorted_entries("slang_terms")
        }
        self.stop_words = {row["word"].lower() for row in tables["stop_words"]}
        self.models = {
            row["model_id"]: Model(row["intercept"], dict(enumerate(row["weights"])))
            for row in sorted(tables["saved_models"], key=lambda row: row["model_id"])
        }
        self.current_model = self.models[max(self.models)]
        self.targets = defaultdict(set)
        for label in tables["post_labels"]:
            if label["user_name"] is not None:
                self.targets[label["id"], label["user_name"]].add(label["target"])

    def clean(self, text):
        cleaned = strip_tags_and_urls(text)
        for symbol, meaning in self.emoticons:
            cleaned = f"EMOJI{meaning}".join(cleaned.split(symbol))
        expanded = " ".join(
            self.slang.get(word.upper(), word) for word in cleaned.split()
        )
        return "".join(
            c for c in expanded if c.isalnum() or not "!" <= c <= "~"
        ).lower()

    def tokens(self, text):
        cleaned = self.clean(text or "").replace("\t", " ")
        return (
            cleaned.rstrip(" ").split(" ") if cleaned.strip(" ") or not cleaned else []
        )

    def featurize(self, posts, weighted_by=None, buckets=1000, ignored=()):
        def count_terms(post):
            tokens = self.tokens(post["text"])
            return Counter(
                bucket(token, buckets) for token in tokens if token not in ignored
            )

        idf_corpus = posts if weighted_by is None else weighted_by
        doc_freqs = Counter(key for post in idf_corpus for key in count_terms(post))

        def idf(key):
            return math.log((len(idf_corpus) + 1) / (doc_freqs[key] + 1))

        return [
            Example(post, {k: n * idf(k) for k, n in count_terms(post).items()})
            for post in posts
        ]

    def labelled(self, posts):
        distinct_posts = {post["id"]: post for post in posts}.values()
        return [
            post | {"target": target}
            for post in distinct_posts
            for target in self.targets[post["id"], post["user_name"]]
        ]

    def distinct_pool(self, weighted_by=None):
        return list(
            {e.post["id"]: e for e in self.featurize(self.pool, weighted_by)}.values()
        )

    def learn(self, c, batch_size, shared_idf=False):
        """Yield the selected posts' uncertainty by id, the counts and the metrics of each round."""
        idf_corpus = self.init + self.pool if shared_idf else None
        training = self.featurize(self.init, idf_corpus)
        test = self.featurize(self.test, idf_corpus)
        remaining = self.distinct_pool(idf_corpus)
        selected = {}
        while True:
            model = fit_exact_model(training, c)
            counts = {
                "n_remaining": len(remaining),
                "n_new_samples": len(filter_labelled(training)),
            }
            yield {"chosen": selected} | counts | model.metrics(test)
            if not remaining:
                return
            remaining.sort(
                key=lambda example: (-model.uncertainty(example), example.post["id"])
            )
            batch, remaining = remaining[:batch_size], remaining[batch_size:]
            selected = {
                example.post["id"]: model.uncertainty(example) for example in batch
            }
            training += self.featurize(
                self.labelled([example.post for example in batch]), idf_corpus
            )
