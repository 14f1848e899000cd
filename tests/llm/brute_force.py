"""Brute-force reference implementations that share no code with the corpus operators under test."""

import re
from itertools import combinations, groupby
from math import fsum, isfinite, sqrt

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_true_spans(flags):
    """Return the (start, end) span of each run of true flags."""
    spans, offset = [], 0
    for flag, run in groupby(flags):
        length = len(list(run))
        if flag:
            spans.append((offset, offset + length))
        offset += length
    return spans


def find_cosine_pairs(rows, threshold):
    """Return index pairs of same-label (id, vector, label) rows with cosine >= ``threshold``."""

    def dot(left, right):
        return fsum(a * b for a, b in zip(left, right))

    valid_rows = [
        (index, vector, label, sqrt(dot(vector, vector)))
        for index, (row_id, vector, label) in enumerate(rows)
        if None not in (row_id, vector, label)
        and None not in vector
        and all(map(isfinite, vector))
        and any(vector)
    ]
    return [
        (left_index, right_index)
        for i, (left_index, left, left_label, left_norm) in enumerate(valid_rows)
        for right_index, right, right_label, right_norm in valid_rows[i + 1 :]
        if left_label == right_label
        and len(left) == len(right)
        and dot(left, right) / (left_norm * right_norm) >= threshold
    ]


def flag_repeated_bytes(rows, length):
    """For each distinct (id, text), flag bytes in a ``length``-byte n-gram seen at a lower id."""
    encoded = {row: (row[1] or "").encode() for row in rows}
    min_ids = {}
    for (doc_id, _), data in encoded.items():
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            min_ids[data[i : i + length]] = min(
                min_ids.get(data[i : i + length], doc_id), doc_id
            )
    flags = {row: [False] * len(data) for row, data in encoded.items()}
    for row, data in encoded.items():
        for i in range(len(data) - length + 1 if row[0] is not None else 0):
            if min_ids[data[i : i + length]] < row[0]:
                flags[row][i : i + length] = [True] * length
    return flags


def find_maximal_repeats(items, doc_ids, min_length):
    """Map each maximal repeat found in multiple documents to its (item index, start) positions."""
    occurrences = {}
    for index, item in enumerate(items):
        for start in range(len(item)):
            for end in range(start + min_length, len(item) + 1):
                occurrences.setdefault(item[start:end], set()).add((index, start))

    def get_neighbors(positions, offset):
        shifted = (
            (i, pos + offset, 0 <= pos + offset < len(items[i])) for i, pos in positions
        )
        return {
            items[i][pos] if in_bounds else (i, pos) for i, pos, in_bounds in shifted
        }

    return {
        substring: positions
        for substring, positions in occurrences.items()
        if len({doc_ids[index] for index, _ in positions}) > 1
        and len(get_neighbors(positions, -1)) > 1
        and len(get_neighbors(positions, len(substring))) > 1
    }


def find_base_secrets(text):
    """Return the (kind, start, end) of each secret matched by the base rules, sorted by start."""
    text = text or ""
    matches = [
        *(
            (m, "assign")
            for m in re.finditer(_SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *((m, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *((m, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for match, kind in matches),
        key=lambda finding: finding[1],
    )


def jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def shingles(text, size):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {tuple(words[start : start + size]) for start in starts}


def jaccard_components(rows, shingle_size, threshold_percent):
    """Map each id in the (id, text) rows to the minimum id of its Jaccard similarity component."""
    shingle_sets = [
        (doc_id, shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if 100 * min(len(left), len(right))
        >= threshold_percent * max(len(left), len(right), 1)
        and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    return find_connected_components([doc_id for doc_id, _ in shingle_sets], edges)


def without_repeated_lines(rows, window_size):
    """Return text by id with repeated line windows removed, for (id, text) rows with unique ids."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = (text or "").split("\n"), set()
        for i in range(len(lines) - window_size + 1):
            window = tuple(lines[i : i + window_size])
            if window in seen and "".join(window).strip(" \t\r\f\v"):
                duplicate_indices.update(range(i, i + window_size))
            seen.add(window)
        retained_text = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        deduplicated[doc_id] = text and retained_text
    return deduplicated


def bounded_best_fit(lengths, capacity, max_open_bins):
    """Return the free space in each item's bin just before the item is placed."""
    free_spaces, space_before = [], []
    for length in lengths:
        candidates = [space for space in free_spaces if space >= length]
        if candidates or len(free_spaces) == max_open_bins:
            free_spaces.remove(min(candidates or free_spaces))
        space_before.append(min(candidates, default=capacity))
        if space_before[-1] > length:
            free_spaces.append(space_before[-1] - length)
    return space_before
