"""The corpus operators in plain Python, for comparison on small tables."""

import hashlib
import re
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def near_groups(texts, n=5):
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(lower(text))
        sets[key] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {key: key for key in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {key: new if g == old else g for key, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in texts}


def benchmark_hits(texts, items, n=13):
    windows = defaultdict(set)
    for item, text in items.items():
        words = ALPHANUMERIC.findall(lower(text))
        for i in range(max(1, len(words) - n + 1) if words else 0):
            windows[tuple(words[i : i + n])].add(item)
    found = {}
    for key, text in texts.items():
        words, hit, names = ALPHANUMERIC.findall(lower(text)), set(), set()
        for window, own in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= own
        found[key] = (len(words), len(hit), sorted(names))
    return found


def without_passages(texts, n=50):
    words = {key: WORD.findall(text or "") for key, text in texts.items()}
    owner = {}
    for key in sorted(texts):
        for i in range(len(words[key]) - n + 1):
            owner.setdefault(tuple(words[key][i : i + n]), key)
    left = {}
    for key, own in words.items():
        gone = {j for i in range(len(own) - n + 1) if owner[tuple(own[i : i + n])] < key for j in range(i, i + n)}
        left[key] = " ".join(w for j, w in enumerate(own) if j not in gone)
    return left


def without_lines(texts, min_chars=20, min_docs=3):
    def key_of(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for key, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(key)
    gone = {k: max(keys) for k, keys in holders.items() if len(k) >= min_chars and len(keys) >= min_docs}
    return {key: "\n".join(line for line in (text or "").split("\n") if gone.get(key_of(line), key) == key) for key, text in texts.items()}


def sha256(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()
