"""Personal data in text by weak supervision.

Fixed patterns find emails, IP addresses, card and phone numbers; those spans always count.
Further candidates (access keys, passwords, tokens, account and identity numbers, cards and
phone numbers that run into other digits) are weak: several labelers vote on each or abstain, expectation-
maximisation estimates from all votes in the corpus how reliable each labeler is, and a
logistic classifier trained on the resulting probabilities decides over a span's features.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import map_rows, read

KINDS = ("email", "ip", "card", "phone", "secret", "account", "identity")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts at the first digit of a run, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Weak candidates: a long token that mixes in digits; an international bank account number;
# an identity number in groups of 3, 2 and 4; a ten-digit phone number with or without its
# country code; a run of digits as long as a card number.
WEAK = re.compile(
    r"(?P<account>\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b)"
    r"|(?P<identity>(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-]))"
    r"|(?P<phone>(?<![0-9.+-])(?:\+?1[\x20.-])?\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-]))"
    r"|(?P<card>(?<![0-9.-])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9.-]))"
    r"|(?P<secret>(?<![A-Za-z0-9_/+.@-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+={0,2}(?![A-Za-z0-9@]))")
# What follows a word for credentials is a candidate whatever it looks like.
CREDENTIAL_STEMS = ("passw", "passphrase", "pwd", "token", "secret", "key", "credential")
CREDENTIAL = re.compile(
    r"(?:passw(?:or)?d|passphrase|pwd|token|secret|api[ _-]?key|credential)s?[\"']?\s*+(?:is\s|=|:)\s*+[\"']?"
    r"(?P<secret>[^\s\"',;<>]+)", re.I)

# Gazetteer: prefixes by which services mark their keys, and country codes of bank accounts.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "glpat-", "sk-", "sk_live_", "pk_live_",
                "xoxb-", "xoxp-", "eyJ")
ACCOUNT_COUNTRIES = frozenset("AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split())
# First digits of the large card issuers.
CARD_ISSUERS = "3456"
CONTEXT = {
    "secret": re.compile(r"(?:passw(?:or)?d|pwd|token|secret|api[ _-]?key|credential)s?[\"']?\s*(?:is|=|:)\s*[\"']?$", re.I),
    "account": re.compile(r"(?:iban|account|konto|compte|cuenta)\W{0,12}(?:no|number|is)?\W{0,3}$", re.I),
    "identity": re.compile(r"(?:ssn|social security|identity)\W{0,12}(?:no|number|is)?\W{0,3}$", re.I),
    "card": re.compile(r"(?:card|visa|mastercard|amex|karte|carte|tarjeta)\W{0,12}(?:no|number|is)?\W{0,3}$", re.I),
    "phone": re.compile(r"(?:call|tel|phone|fax|mobile|telefon)\w*\W{0,12}(?:at|is)?\W{0,3}$", re.I),
}
HEX = re.compile(r"[0-9a-f]+\Z|[0-9A-F]+\Z")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str):
    """Leftmost non-overlapping addresses, found from each @ so that long runs stay linear."""
    last, at = 0, text.find("@")
    while at >= 0:
        match = DOMAIN.match(text, at) if at > last else None
        if match:
            start = at
            while start > last and LOCAL_PART.match(text[max(last, start - 64):start][::-1]).end():
                start -= LOCAL_PART.match(text[max(last, start - 64):start][::-1]).end()
            if start < at:
                yield "email", start, match.end()
                last = match.end()
        at = text.find("@", max(at + 1, last))


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four fixed kinds; a match that fails its check is dropped."""
    spans = list(emails(text)) if "@" in text else []
    if not DIGIT.search(text):
        return spans
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if 14 <= match.end() - match.start() <= 37:  # 19 digits and the signs between them
            digits = re.sub(r"[^0-9]", "", match[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 10 <= len(re.sub(r"[^0-9]", "", match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return spans


def candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Weak candidates outside the fixed spans as (kind, start, end), none overlapping another."""
    found = []
    lowered = text.lower()
    if any(stem in lowered for stem in CREDENTIAL_STEMS):
        for match in CREDENTIAL.finditer(text):
            end = match.start("secret") + len(match["secret"].rstrip(".!?)"))
            found.append(("secret", match.start("secret"), end))
    if DIGIT.search(text):
        found += [(match.lastgroup, *match.span()) for match in WEAK.finditer(text)]
    starts, ends = [], []
    for _, start, end in sorted(taken, key=lambda span: span[1]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    reach = 0
    for kind, start, end in sorted(found, key=lambda span: span[1]):
        after = bisect_right(ends, start)  # the first fixed span that ends behind the start
        if reach <= start < end and (after == len(starts) or end <= starts[after]):
            yield kind, start, end
            reach = end


def weak_spans(text: str, taken: list[tuple[str, int, int]]):
    """Candidates outside the fixed spans as (kind, start, end, features). The first four
    features are the votes of the pattern, gazetteer, context and character-mix labelers:
    1 for, -1 against, 0 no opinion."""
    for kind, start, end in candidates(text, taken):
        value = text[start:end]
        context = int(bool(CONTEXT[kind].search(text[max(0, start - 40):start])))
        body = re.sub(r"[^0-9A-Za-z]", "", value)
        if kind == "secret":
            strong = bool(HEX.match(value)) and len(value) >= 16 or len(value) == 20 and value.isupper()
            pattern = 2 * int(strong) - 1 if len(value) >= 12 else 0  # short ones may be passwords
            listed = int(value.startswith(KEY_PREFIXES))
            changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
            mixed = changes >= (2 if len(value) >= 12 else 1)
        elif kind == "account":
            pattern = 2 * int(int("".join(str(int(c, 36)) for c in body[4:] + body[:4])) % 97 == 1) - 1
            listed, mixed = 1 if value[:2] in ACCOUNT_COUNTRIES else -1, len(body) >= 15
        elif kind == "card":
            pattern = 2 * int(luhn(body)) - 1
            listed, mixed = 1 if body[0] in CARD_ISSUERS else -1, len(set(body)) >= 4
        else:
            pattern = 2 * int(body.lstrip("1")[:1] > "1" if kind == "phone" else body[:3] not in ("000", "666")) - 1
            listed, mixed = 0, len(set(body)) >= 4
        yield kind, start, end, (pattern, listed, context, 2 * int(mixed) - 1, int(len(value) >= 24), int(value.isalnum()))


def estimate(counts: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate with given votes is personal data. Labelers err
    independently; expectation-maximisation estimates how often each is right when it votes,
    starting from the majority and from the belief that seven in eight votes are right."""
    votes = np.array(list(counts), float)
    weight = np.array(list(counts.values()), float)
    truth = 1 / (1 + np.exp(-2 * votes.sum(axis=1)))
    for _ in range(rounds):
        agree = np.where(votes > 0, truth[:, None], np.where(votes < 0, 1 - truth[:, None], 0))
        right = ((agree * weight[:, None]).sum(0) + 7) / ((np.abs(votes) * weight[:, None]).sum(0) + 8)
        share = ((truth * weight).sum() + 1) / (weight.sum() + 2)
        odds = np.log(share / (1 - share)) + votes @ np.log(right / (1 - right))
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(counts, truth.tolist()))


def train(rows: list[tuple[str, tuple[int, ...], int]]) -> dict[str, tuple[float, ...]]:
    """Weights of the span classifier per kind, from counts of (kind, features)."""
    model = {}
    for kind in {kind for kind, _, _ in rows}:
        features = {f: n for k, f, n in rows if k == kind}
        votes: Counter = Counter()
        for f, n in features.items():
            votes[f[:4]] += n
        truth = estimate(votes)
        x = np.array([(1, *f) for f in features], float)
        y = np.array([truth[f[:4]] for f in features])
        n = np.array(list(features.values()), float)
        w = np.zeros(x.shape[1])
        for _ in range(25):  # Newton steps of a ridge-penalised logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (n * (y - p)) - 0.1 * w
            w += np.linalg.solve((x * (n * p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        model[kind] = tuple(w.tolist())
    return model


def encode(spans: list[tuple[str, int, int]]) -> str:
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def fit_span_classifier(docs: DataFrame) -> dict[str, tuple[float, ...]]:
    """Gather vote and feature counts over all documents (at most a few hundred distinct
    combinations reach the driver) and train the classifier on them."""
    def make():
        def work(texts):
            counts = Counter((kind, *features) for text in texts if text
                             for kind, _, _, features in weak_spans(text, fixed_spans(text)))
            for (kind, *features), n in counts.items():
                yield kind, features, n
        return work

    counted = map_rows(docs.select("text"), make, {"kind": "string", "features": "array<int>", "n": "bigint"})
    rows = counted.groupBy("kind", "features").agg(F.sum("n").alias("n")).collect()
    return train(sorted((r.kind, tuple(r.features), r.n) for r in rows))


def find_personal_data(docs: DataFrame, model: dict[str, tuple[float, ...]] | None = None) -> DataFrame:
    """One row per document: `doc_id`, counts of the fixed kinds, a digest of the fixed spans,
    all `spans` as kind:start:end in code points, and their number `n_spans`. Texts of any length
    are read whole, in about linear time. Null and empty texts have no spans;
    repeated documents give repeated rows; other columns are left out."""
    model = fit_span_classifier(docs) if model is None else model

    def make():
        def work(ids, texts):
            for doc_id, text in zip(ids, texts):
                fixed = fixed_spans(text) if text else []
                found = Counter(kind for kind, _, _ in fixed)
                weak = [(kind, start, end) for kind, start, end, features in weak_spans(text or "", fixed)
                        if kind in model and model[kind][0] + sum(
                            w * f for w, f in zip(model[kind][1:], features)) > 0]
                yield (doc_id, *(found[kind] for kind in KINDS[:4]),
                       hashlib.sha256(encode(fixed).encode()).hexdigest(), encode(fixed + weak), len(fixed) + len(weak))
        return work

    return map_rows(docs.select("doc_id", "text"), make, {
        "doc_id": "bigint", "n_email": "bigint", "n_ip": "bigint", "n_card": "bigint",
        "n_phone": "bigint", "base_sha256": "string", "spans": "string", "n_spans": "bigint"})


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read(spark, data_dir, "documents"))
