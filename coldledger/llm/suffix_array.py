"""Sort all suffixes of a sequence by the difference-cover method."""

from __future__ import annotations

import numpy as np


def _joined(*columns: np.ndarray) -> np.ndarray:
    """One number for each row of the columns, in the rows' order."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * width >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * width + column
    return key


def suffix_order(letters: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``letters`` (numbers from 1), smallest suffix first.

    Suffixes that start at two of every three places are sorted by their first three letters,
    named, and, while names repeat, sorted by the order of the names' own suffixes. The others
    follow from one letter and the rank after it, and are merged in.
    """
    n = len(letters)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: letters[i:].tolist()), np.int64)
    text = np.concatenate([letters.astype(np.int64), np.zeros(4, np.int64)])
    end = n + (n % 3 == 1)  # one sample past the end parts the two halves of the names
    sample = np.concatenate([np.arange(1, end, 3), np.arange(2, end, 3)])
    triples, names = np.unique(_joined(text[sample], text[sample + 1], text[sample + 2]), return_inverse=True)
    if len(triples) < len(sample):
        names[suffix_order(names + 1)] = np.arange(len(sample))
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names + 1
    sample = sample[np.argsort(names)]
    sample = sample[sample < n]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_joined(text[rest], rank[rest + 1]), kind="stable")]
    place = np.arange(len(rest))
    for kind in (1, 2):
        other = sample[sample % 3 == kind]
        both = np.concatenate([other, rest])
        key = _joined(*[text[both + k] for k in range(kind)], rank[both + kind])
        place += np.searchsorted(key[: len(other)], key[len(other) :])
    order = np.full(n, -1)
    order[place] = rest
    order[order < 0] = sample
    return order
