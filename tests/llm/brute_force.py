"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from hashlib import sha256
from itertools import combinations, pairwise
from string import ascii_lowercase, ascii_uppercase

_WHITESPACE = " \t\n\x0b\x0c\r"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def split_words(text: str) -> list[str]:
    return re.findall(f"[^{_WHITESPACE}]+", text)


def find_base_secrets(text: str) -> list[str]:
    assignments = re.finditer(
        _SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII
    )
    findings = [
        *(("assign", m) for m in assignments if len(m[2]) >= 8),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32),
    ]
    findings.sort(key=lambda finding: finding[1].start())
    return [f"{kind}:{match.start()}:{match.end()}" for kind, match in findings]


def remove_repeated_lines(
    texts: Mapping[int, str], min_documents: int
) -> dict[int, tuple]:
    """Return each document's cleaned text, original line count and dropped line count."""

    def normalize(line: str) -> str:
        return line.strip(_WHITESPACE).translate(_LOWER)

    doc_freq = Counter(
        k for text in texts.values() for k in set(map(normalize, text.split("\n"))) if k
    )
    result = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        retained = [line for line in lines if doc_freq[normalize(line)] < min_documents]
        result[doc_id] = ("\n".join(retained), len(lines), len(lines) - len(retained))
    return result


def compute_text_metrics(text: str) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_near_duplicate_groups(
    texts: Mapping[int, str], shingle_size: int, threshold_pct: int
) -> dict[int, tuple]:
    """Return each document's distinct shingle count and the smallest id in its group."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text.translate(_LOWER))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if (
            left
            and right
            and 100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if (
                100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
                and group_ids[a] != group_ids[b]
            ):
                low, high = sorted((group_ids[a], group_ids[b]))
                group_ids = {
                    doc_id: low if old == high else old
                    for doc_id, old in group_ids.items()
                }
    return {doc_id: (len(shingles[doc_id]), group_ids[doc_id]) for doc_id in texts}


def capped_targets(
    sizes: Mapping, weights: Mapping, budget: float, max_epochs: int
) -> dict:
    targets, uncapped = {}, {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        rate = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if weights[source] * rate > max_epochs * sizes[source]
        }
        if not capped:
            targets |= {source: weights[source] * rate for source in uncapped}
            break
        targets |= {source: max_epochs * sizes[source] for source in capped}
        uncapped -= capped
    return dict.fromkeys(sizes, 0) | targets


def chat_digests(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[conv_id] = (
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )
    return digests


def total_cut_cost(
    cuts: Sequence[int], penalties: Mapping[int, int], window: int
) -> float:
    lengths = [end - start for start, end in pairwise([0, *cuts])]
    if max(lengths) > window:
        return math.inf
    return sum(window - length for length in lengths) + sum(
        penalties[cut] for cut in cuts
    )


def min_cut_cost(penalties: Mapping[int, int], window: int) -> float:
    *inner_cuts, last_cut = sorted(penalties)
    candidates = (
        cuts
        for size in range(len(inner_cuts) + 1)
        for cuts in combinations(inner_cuts, size)
    )
    return min(
        total_cut_cost([*cuts, last_cut], penalties, window) for cuts in candidates
    )


class KneserNey:
    """Recursive implementation of interpolated modified Kneser-Ney smoothing on word tuples."""

    def __init__(self, texts: Iterable[str], order: int, min_count: int):
        self._order = order
        highest_order_counts = Counter(
            ngram for text in texts for ngram in self._grams(text)
        )
        self._adjusted = Counter(highest_order_counts)
        raw_counts = Counter()
        for ngram, count in highest_order_counts.items():
            for start in range(order):
                raw_counts[ngram[start:]] += count
        self._adjusted.update(ngram[1:] for ngram in raw_counts if len(ngram) > 1)
        self._listed = {
            g for g, count in raw_counts.items() if len(g) == 1 or count >= min_count
        }
        self._spectrum = Counter(
            (len(ngram), count) for ngram, count in self._adjusted.items()
        )
        self._total = defaultdict(int)
        self._mass = defaultdict(float)
        for ngram, count in self._adjusted.items():
            self._total[ngram[:-1]] += count
            self._mass[ngram[:-1]] += self._discounted(ngram)

    def perplexity(self, text: str) -> float:
        log_probs = [math.log(self.probability(ngram)) for ngram in self._grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 2.0**-32
        backoff_prob = self.probability(ngram[1:])
        total = self._total[ngram[:-1]]
        if not total:
            return backoff_prob
        return (
            self._discounted(ngram) / total
            + (1 - self._mass[ngram[:-1]] / total) * backoff_prob
        )

    def _discounted(self, ngram: tuple) -> float:
        if ngram not in self._listed:
            return 0.0
        k = min(self._adjusted[ngram], 3)
        n = [self._spectrum[len(ngram), count] for count in range(5)]
        can_estimate = n[1] and n[2] and n[k] and n[k + 1]
        discount = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if can_estimate
            else 0
        )
        return self._adjusted[ngram] - (discount if discount > 0 else k / 2)

    def _grams(self, text: str) -> list[tuple]:
        words = [" begin"] * (self._order - 1) + split_words(text.lower()) + [" end"]
        return [
            tuple(words[end - self._order : end])
            for end in range(self._order, len(words) + 1)
        ]
