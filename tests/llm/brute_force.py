"""Plain single-machine versions of the corpus operators, to compare with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WHITESPACE = " \t\n\x0b\x0c\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def repeated_passages(docs: list[tuple], window: int = 13) -> dict:
    """doc_id: (words, removed words, kept text)."""
    words = {i: WORD.findall(text or "") for i, text in docs}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, own in words.items():
        gone = {
            at
            for k in range(len(own) - window + 1)
            if first[tuple(own[k : k + window])] < i
            for at in range(k, k + window)
        }
        out[i] = (len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone))
    return out


def ascii_lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def common_lines(docs: list[tuple], min_documents: int = 10) -> dict:
    """doc_id: (lines, dropped lines, kept text)."""

    def key(line: str) -> str:
        return ascii_lower(line.strip(WHITESPACE))

    lines = {i: (text or "").split("\n") for i, text in docs}
    seen = Counter(k for own in lines.values() for k in {key(x) for x in own})
    out = {}
    for i, own in lines.items():
        kept = [x for x in own if not key(x) or seen[key(x)] < min_documents]
        out[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    return out


def equal_texts(docs: list[tuple]) -> dict:
    """doc_id: (smallest id, group size, digest)."""
    groups = defaultdict(list)
    for i, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {i: (min(g), len(g), sha(text)) for text, g in groups.items() for i in g}


def fingerprint(text: str | None) -> int:
    words = WORD.findall(ascii_lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(prints: dict, max_bits: int = 2) -> dict:
    """doc_id: smallest id reachable over fingerprints that nearly agree."""
    label = {i: i for i in prints}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: root(i) for i in ids}


def top_matches(vectors: dict, queries: list, k: int) -> set:
    """(query, rank, id, score) over dictionaries of whole-number vectors."""
    out = set()
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def near_pairs(words) -> set:
    """Both orders of every two words that one edit separates."""
    words, pairs = set(words), set()
    holes: dict = defaultdict(set)
    for w in words:
        for k in range(len(w)):
            rest = w[:k] + w[k + 1 :]
            holes[k, rest].add(w)
            if rest in words:
                pairs |= {(w, rest), (rest, w)}
    return pairs | {(a, b) for group in holes.values() for a in group for b in group if a != b}


def spelling_variants(texts: list, min_length: int = 7, min_occurrences: int = 2, times: int = 10) -> dict:
    """word: (form, root, occurrences, near words, occurrences of the form)."""
    runs = Counter(ascii_lower(w) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in runs.items() if len(w) >= min_length and c >= min_occurrences}
    near = defaultdict(set)
    for a, b in near_pairs(n):
        near[a].add(b)
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= times * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def mix_targets(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Targets by handing on what exceeds ``most`` times a source's size."""
    capped: dict = {}
    while True:
        open_ = [s for s in sizes if s not in capped]
        rest = sum(sizes.values()) - sum(capped.values())
        total = sum(weights[s] for s in open_)
        shares = {s: rest * weights[s] / total for s in open_}
        over = {s: float(most * sizes[s]) for s in open_ if shares[s] > most * sizes[s] + 1e-9}
        if not over:
            return capped | shares
        capped |= over
        if math.isclose(sum(capped.values()), sum(sizes.values())) or len(capped) == len(sizes):
            return capped | {s: 0.0 for s in sizes if s not in capped}


def collocations(docs: list[tuple], min_count: int = 30, top: int = 2000) -> set:
    """Rows of (lang, rank, phrase, a, l, r, n, score) for (text, lang)."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", ascii_lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        phrases = [(p, a) for p, a in f.items() if len(p) > 1 and a >= min_count]
        inside: Counter = Counter()
        for p, a in phrases:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        rows = []
        for p, a in phrases:
            if 100 * inside[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (s, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -s))
    return out


def trigrams(text: str | None) -> Counter:
    """Letter trigrams around a letter, other characters as blanks."""
    letters = "".join(c if c.isalpha() else " " for c in f" {(text or '').lower()} ")
    return Counter(letters[k : k + 3] for k in range(len(letters) - 2) if letters[k + 1] != " ")


def languages(labelled: list[tuple], texts: list) -> list:
    """The language whose summed TF-IDF vector is nearest to each text."""
    known = [(trigrams(t), lang) for t, lang in labelled]
    seen = Counter(g for counts, _ in known for g in counts)

    def vector(counts: Counter) -> dict:
        weighted = {g: math.log1p(c) * (math.log((1 + len(known)) / (1 + seen[g])) + 1) for g, c in counts.items()}
        norm = math.sqrt(sum(w * w for w in weighted.values())) or 1.0
        return {g: w / norm for g, w in weighted.items()}

    centres: dict = defaultdict(Counter)
    for counts, lang in known:
        for g, w in vector(counts).items():
            centres[lang][g] += w
    norms = {lang: math.sqrt(sum(w * w for w in centre.values())) for lang, centre in centres.items()}
    out = []
    for text in texts:
        own = vector(trigrams(text))
        near = {lang: sum(w * centre[g] for g, w in own.items()) / norms[lang] for lang, centre in centres.items()}
        out.append(max(sorted(near), key=near.get) if own else "und")
    return out


def statistics(text: str | None) -> list[float]:
    """What describes a text's quality, counted in bytes."""
    data = (text or "").encode()
    words = re.findall(rb"[^\x20\x09-\x0D]+", data)
    n, visible = max(len(words), 1), max(sum(map(len, words)), 1)

    def share(pattern: bytes) -> float:
        return math.sqrt(len(re.findall(pattern, data)) / visible)

    return [
        math.log1p(len(words)),
        math.log1p(visible / n if words else 0),
        math.log1p(len(words) / (1 + data.count(b"\n"))),
        share(rb"[!#$%&()*+/<=>@\[\\\]^_`{|}~]"),
        share(rb"[A-Z]"),
        share(rb"[0-9]"),
        share(rb"[.,;:'?\-\"]"),
        math.sqrt(sum(len(w) == 1 for w in words) / n),
        math.sqrt(sum(a == b for a, b in zip(words, words[1:], strict=False)) / n),
        math.log1p(len(set(words))) / math.log1p(n),
    ]


def quality(labelled: list[tuple], texts: list, shrinkage: float = 0.1) -> np.ndarray:
    """Probability of class 1 from one normal distribution per class."""
    x = np.array([statistics(t) for t in texts])
    log_density = []
    for label in (0, 1):
        rows = np.array([statistics(t) for t, own in labelled if own == label])
        spread = np.cov(rows.T, bias=True)
        diagonal = np.diag(np.maximum(np.diag(spread), 1e-4))
        covariance = (1 - shrinkage) * spread + shrinkage * diagonal + 1e-4 * np.eye(len(spread))
        away = x - rows.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)
        share = (len(rows) + 1) / (len(labelled) + 2)
        log_density.append(math.log(share) - 0.5 * (np.linalg.slogdet(covariance)[1] + distance))
    return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))
